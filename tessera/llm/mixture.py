"""Assignment of documents to shards that all have the mixture of sources of the whole.

Proportional stratified interleaving: the documents of each source are shuffled and ranked; a document's
fractional rank, its rank over the size of its source, spreads every source evenly between 0 and 1.
Sorted by it, any stretch holds each source in proportion, so the sequence is cut into equal stretches.

Neither order is sorted in one place. Rows are numbered within narrow ranges of the sort key, and each
range starts where the counts of the ranges before it end, so a source that holds most rows, or all of
them, is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.components import written
from tessera.sources.tables import table_path

SHARDS = 16
#: Rows that one range of a sort key holds, on average.
RANGE_ROWS = 50_000


def _numbered(rows: DataFrame, group: list[str], span: Column, order: list[str], name: str) -> DataFrame:
    """Add ``name``, the 0-based place of each row in its group, and ``of``, the size of the group.

    ``span`` numbers the ranges, which follow each other in ``order``.
    """
    rows = rows.withColumn("span", span)
    counts = rows.groupBy(*group, "span").agg(F.count(F.lit(1)).alias("held"))
    whole = Window.partitionBy(*group)
    before = F.sum("held").over(whole.orderBy("span").rowsBetween(Window.unboundedPreceding, -1))
    starts = counts.select(*[F.col(c).alias(f"_{c}") for c in [*group, "span"]], F.coalesce(before, F.lit(0)).alias("start"),
                           F.sum("held").over(whole).alias("of"))
    place = F.row_number().over(Window.partitionBy(*group, "span").orderBy(*order)) - 1
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in [*group, "span"]]
    return rows.withColumn("place", place).join(starts, same).select(
        *[c for c in rows.columns if c != "span"], (F.col("start") + F.col("place")).alias(name), "of")


def shards_of(docs: DataFrame, shards: int = SHARDS, seed: int = 17, by: str = "source") -> DataFrame:
    """Shard and ``slot`` of every row of ``docs`` (``doc_id``, ``text`` and the column ``by``).

    Returns ``doc_id``, ``by``, ``size`` (UTF-8 bytes of the text and 1), ``text_crc32``, ``shard`` from 0
    and ``slot``, gapless from 0 in each shard. Shards differ by one row at most, and so do each source's
    rows per shard, give or take one. Null texts count as empty, a null source as one of its own. The
    result depends on the seed and the rows only, not on their order; repeated rows take separate slots.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = docs.select("doc_id", F.col(by).alias("stratum"), (F.octet_length(text) + 1).cast("long").alias("size"),
                       F.crc32(text).alias("text_crc32"), F.xxhash64(F.lit(seed), "doc_id").alias("draw"))
    total = docs.count()
    spans = 1 << max(0, total // RANGE_ROWS).bit_length()
    draw = ["draw", "doc_id", "size", "text_crc32"]
    width = (1 << 64) // spans
    ranked = _numbered(rows, ["stratum"], F.floor(F.col("draw") / F.lit(float(width))), draw, "rank")
    ranked = ranked.withColumn("share", (F.col("rank") + 0.5) / F.col("of")).drop("rank", "of")
    ranked = written(ranked, "fractional-ranks").withColumn("all", F.lit(0))
    placed = _numbered(ranked, ["all"], F.floor(F.col("share") * spans), ["share", "stratum", *draw], "place")
    shard = F.floor(F.col("place") * shards / F.lit(max(total, 1)))
    first = F.ceil(shard * total / F.lit(shards))
    return placed.select("doc_id", F.col("stratum").alias(by), "size", "text_crc32", shard.cast("int").alias("shard"),
                         (F.col("place") - first).cast("long").alias("slot"))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shard and slot of every document; ``law`` names what the shards keep equal, their number of rows."""
    found = shards_of(spark.read.parquet(table_path(sf_dir, "documents")))
    return found.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"), "source")
