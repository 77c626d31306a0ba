"""Connected components of a graph that is a table of links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import delete_at_exit, new_run_dir

#: Rows of a few numbers that may be sent to every executor.
MOST_BROADCAST = 1_000_000
#: Settings while a table is written: its shuffle files go as soon as it is complete, and Python gets
#: few of the texts, which may be long, at a time.
_WRITING = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "2000"}


def _write(df: DataFrame, path: str) -> DataFrame:
    conf = df.sparkSession.conf
    before = {key: conf.get(key) for key in _WRITING}
    try:
        for key, value in _WRITING.items():
            conf.set(key, value)
        df.write.parquet(path)
    finally:
        for key, value in before.items():
            conf.set(key, value)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def written(df: DataFrame, name: str) -> DataFrame:
    """The rows of ``df``, written to the session's shared folder and read again; deleted when the application ends."""
    path = new_run_dir(df.sparkSession, name)
    rows = _write(df, path)
    delete_at_exit(df.sparkSession, path)
    return rows


def small(table: DataFrame) -> DataFrame:
    """A written table of short rows, sent to every executor in joins if it has at most ``MOST_BROADCAST`` rows."""
    return F.broadcast(table) if table.count() <= MOST_BROADCAST else table


def row_code(version: str | None = None) -> Column:
    """A 64-bit name for all rows that agree in ``doc_id``, null or not, and ``text``, or its hash ``version``."""
    return F.xxhash64(F.col("doc_id").cast("long"), version or F.xxhash64("text"))


def with_marks(docs: DataFrame, marks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows of ``docs`` as a struct ``row``: those whose ``row_code`` has ``marks``, with these, and all others.

    While few rows are marked, only their texts are shuffled.
    """
    marks = written(marks, "marks")
    codes = small(marks.select("code"))
    rows = docs.select(F.struct(*docs.columns).alias("row"), row_code().alias("code"))
    marked = rows.join(codes, "code", "left_semi").join(marks, "code")
    return marked, rows.join(codes, "code", "left_anti").select("row")


class Scratch:
    """Tables written to the shared folder for the length of a ``with`` block, then deleted."""

    def __init__(self, spark: SparkSession):
        self.spark, self.paths = spark, []

    def __enter__(self) -> "Scratch":
        return self

    def write(self, df: DataFrame, name: str) -> DataFrame:
        path = new_run_dir(self.spark, name)
        self.paths.append(path)
        return _write(df, path)

    def __exit__(self, *_) -> None:
        context = self.spark.sparkContext
        for path in self.paths:
            path = context._jvm.org.apache.hadoop.fs.Path(path)
            path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)


def connected_components(links: DataFrame, scratch: Scratch, a: str = "a", b: str = "b") -> DataFrame:
    """Smallest node that each linked node reaches: ``node`` and ``component``, both bigint.

    Alternates two steps until nothing changes: every node hands its larger neighbours to its
    smallest one, then its smaller neighbours. Links only ever move towards the smallest node, so
    no component is gathered in one place. Smallest nodes and unlinked nodes have no row.
    """
    def star(rows: DataFrame) -> DataFrame:
        return rows.where("node <> component").distinct()

    current = scratch.write(star(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component"))), "links")
    state = None
    while True:
        flipped = current.select(F.col("component").alias("node"), F.col("node").alias("component"))
        both = current.unionByName(flipped)
        least = both.groupBy("node").agg(F.least("node", F.min("component")).alias("least"))
        large = star(both.where("component > node").join(least, "node")
                     .select(F.col("component").alias("node"), F.col("least").alias("component")))
        least = large.groupBy("node").agg(F.min("component").alias("least"))
        small = large.join(least, "node").select(F.col("component").alias("node"), F.col("least").alias("component"))
        current = scratch.write(star(small.unionByName(least.withColumnRenamed("least", "component"))), "links")
        new = current.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "component"))).first()
        if new == state:
            return current
        state = new
