"""Ranked search against scoring every document for every item."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np

from tessera.llm import ranked_search

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
RANDOM = np.random.default_rng(5)


def split(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def expected_ranks(docs, items, k):
    words = {i: split(text) for i, text in docs if split(text)}
    total, length = len(words), sum(map(len, words.values()))
    holding = Counter(w for ws in words.values() for w in set(ws))
    out = []
    for item, text in items:
        scores = []
        for i, ws in words.items():
            tf, m = Counter(ws), 75 + 25 * len(ws) * total // length
            scores.append((-sum(math.floor(1000 * math.log((2 * total + 2) / (2 * holding[w] + 1)))
                                * (1_000_000_000 * tf[w] // (1000 * tf[w] + 12 * m)) for w in split(text)), i))
        out += [(item, r, i, -s) for r, (s, i) in enumerate(sorted(scores)[:k], 1) if s < 0]
    return out


def test_ranked_documents(spark, monkeypatch):
    """Invented texts with words of very different frequency, copies, nulls, empty and long texts."""
    vocabulary = [f"{'É' if i % 7 == 0 else 'w'}{i}" for i in range(300)]
    chance = 1 / np.arange(1, 301)

    def text(n):
        return " ".join(RANDOM.choice(vocabulary, n, p=chance / chance.sum()))

    texts = [text(n) for n in RANDOM.integers(1, 120, 700)] + [None, "", " ... ", text(20_000), "W1-w1 W2"] + ["w5 w6 same"] * 40
    docs = list(enumerate(texts))
    items = [(i, text(n)) for i, n in enumerate([1, 2, 5, 20, 60])] + [(50, None), (51, "!"), (52, "nowhere"), (53, "same w5"), (54, text(3))]
    table = spark.createDataFrame([(*d, "extra") for d in docs], "doc_id bigint, text string, score string").repartition(3)
    queries = spark.createDataFrame(items, "item_id bigint, text string")
    monkeypatch.setattr(ranked_search, "BLOCK", 6)
    found = ranked_search.ranked_documents(table, queries, 20)
    assert sorted(map(tuple, found.collect())) == sorted(expected_ranks(docs, items, 20))
    assert not ranked_search.ranked_documents(table.limit(0), queries).count()
    assert not ranked_search.ranked_documents(table, queries.limit(0)).count()


def test_the_search_stops_early():
    """Ten lists that agree: a few steps suffice for the best of 100,000 documents."""
    ids = np.arange(100_000)
    reads = []

    class Read(np.ndarray):
        def __getitem__(self, key):
            reads.append(key)
            return super().__getitem__(key)

    docs, impact = ids.view(Read), np.sort(RANDOM.integers(1, 10**9, 100_000))[::-1]
    found, scores = ranked_search.best_documents([(docs, impact)] * 10, ids, 20)
    assert found.tolist() == list(range(20)) and scores[0] == 10 * impact[0]
    assert len(reads) < 200
