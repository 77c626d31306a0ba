"""Shards against the laws that they must keep."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import pytest

from tessera.llm import mixture


@pytest.mark.parametrize("n, range_rows", [(1003, 50), (5, 50_000), (400, 50_000)])
def test_every_shard_has_the_mixture(spark, monkeypatch, n, range_rows):
    """Invented rows, most of them of one source, with nulls, repeated rows and clashing columns."""
    monkeypatch.setattr(mixture, "RANGE_ROWS", range_rows)
    rows = [(i, None if i % 50 == 0 else f"Text é{i % 90}", None if i % 40 == 3 else "big" if i % 3 else f"s{i % 7}", 1, "x") for i in range(n)]
    rows += rows[:3]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, size int, span string").repartition(5)
    found = mixture.shards_of(docs, 16).collect()
    expected = Counter((i, s, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t, s, *_ in rows)
    assert Counter(map(tuple, (r[:4] for r in found))) == expected
    slots, mixed = defaultdict(list), Counter()
    for r in found:
        slots[r.shard].append(r.slot)
        mixed[r.source, r.shard] += 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    sizes = [len(slots[k]) for k in range(16)]
    assert max(sizes) - min(sizes) <= 1 and set(slots) <= set(range(16))
    for source, held in Counter(r.source for r in found).items():
        assert all(abs(mixed[source, k] - held / 16) < 2 for k in range(16))
    again = mixture.shards_of(docs.repartition(2), 16).collect()
    assert sorted(map(str, again)) == sorted(map(str, found))


def test_an_empty_table_has_no_shards(spark):
    empty = spark.createDataFrame([], "doc_id bigint, text string, source string")
    assert mixture.shards_of(empty).collect() == []
