"""Samples of bounded size."""

from __future__ import annotations

from tessera.llm.sampling import bounded_sample


def test_large_groups_keep_their_share(spark):
    """A group with more than a million times the wanted rows still has some in the sample."""
    rows = spark.range(12_000_000).selectExpr("id", "if(id < 3, 'small', 'large') kind")
    counts = {r.kind: r["count"] for r in bounded_sample(rows, "id", 8, "kind").groupBy("kind").count().collect()}
    assert counts["small"] == 3 and 0 < counts["large"] < 30
