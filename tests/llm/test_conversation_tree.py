"""The conversation tree against one built turn by turn."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest

from tessera.llm import conversation_tree


def expected_nodes(turns, ids):
    convs = {i: [] for i in ids}
    for i, turn, role, text in sorted(turns, key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        convs[i].append((role or "", text or ""))
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for i, conv in sorted(convs.items()):
        for d in range(len(conv) + 1):
            members[tuple(conv[:d])].append(i)
            if d:
                children[tuple(conv[:d - 1])].add(tuple(conv[:d]))
        ends[tuple(conv)].append(i)
    leaves, saved, out = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        below = children[node]
        leaves[node] = sum(leaves[c] for c in below) or 1
        saved[node] = sum(saved[c] for c in below) + (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
        out.append((members[node][0], len(node), members[node[:-1]][0] if node else None, len(members[node]), len(below),
                    leaves[node], saved[node], sha256(",".join(map(str, ends[node])).encode()).hexdigest()))
    return out


@pytest.mark.parametrize("tree_turns", [2000, 12])
def test_prefix_tree(spark, monkeypatch, tree_turns):
    """Invented chat turns: shared beginnings, one long chain, repeated and null turns, conversations without any."""
    monkeypatch.setattr(conversation_tree, "TREE_TURNS", tree_turns)
    monkeypatch.setattr(conversation_tree, "BLOCK", 7)
    random = np.random.default_rng(2)
    turns = [(i, t, "user" if t % 2 else None, f"é{random.integers(0, 2)}" * (t + 1)) for i in range(60) for t in range(random.integers(0, 7))]
    turns += [(100, t, "user", f"long {t}") for t in range(90)] + [(101, t, "user", f"long {t}") for t in range(70)]
    turns += [(102, None, "user", None), (102, None, "user", None), (102, 3, None, ""), (102, -4, "a", "b")]
    ids = [*range(60), 100, 101, 102, 200, 201]
    table = spark.createDataFrame([(*t, "extra") for t in turns] + [(None, 1, "user", "x", "extra")],
                                  "conv_id bigint, turn bigint, role string, text string, at string")
    found = conversation_tree.prefix_tree(conversation_tree.numbered_turns(table), spark.createDataFrame([(i,) for i in ids], "conv_id bigint"))
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, expected_nodes(turns, ids)))


def test_no_conversations(spark):
    empty = spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")
    assert conversation_tree.prefix_tree(conversation_tree.numbered_turns(empty), empty).collect() == []
