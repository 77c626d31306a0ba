"""A stored table of documents, one for each id, in which new ones replace old ones.

The table is a folder of Parquet files, divided by a hash of the id, so an update rewrites only the
parts that hold its ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.session import delete_now, new_run_dir

#: Parts of a table. All updates of one table must agree on it.
PARTS = 32
_PART = "id_part"


def _with_part(docs: DataFrame, schema: str, key: str) -> DataFrame:
    declared = T.StructType.fromDDL(schema)
    typed = docs.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in declared]).where(F.col(key).isNotNull())
    return typed.withColumn(_PART, F.pmod(F.hash(key), F.lit(PARTS)))


def read_documents(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The stored documents, with the columns of ``schema``."""
    return spark.read.schema(f"{schema}, {_PART} int").parquet(path).drop(_PART)


def _is_other_data(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds anything but such a table."""
    context = spark.sparkContext
    folder = context._jvm.org.apache.hadoop.fs.Path(path)
    system = folder.getFileSystem(context._jsc.hadoopConfiguration())
    names = [f.getPath().getName() for f in system.listStatus(folder)] if system.exists(folder) else []
    return any(not name.startswith((f"{_PART}=", "_", ".")) for name in names)


def fill_documents(docs: DataFrame, path: str, schema: str, key: str) -> None:
    """Empty the table at ``path`` and store ``docs``, which have each ``key`` once; rows without one are left out.

    A folder that holds other data is refused.
    """
    if _is_other_data(docs.sparkSession, path):
        raise ValueError(f"{path} holds other data than stored documents")
    _with_part(docs, schema, key).repartition(_PART).write.mode("overwrite").partitionBy(_PART).parquet(path)


def create_documents(spark: SparkSession, path: str, schema: str) -> None:
    """Make an empty table at ``path`` unless there is one; a folder that holds other data is refused."""
    if _is_other_data(spark, path):
        raise ValueError(f"{path} holds other data than stored documents")
    spark.createDataFrame([], f"{schema}, {_PART} int").write.mode("ignore").partitionBy(_PART).parquet(path)


def replace_documents(docs: DataFrame, path: str, schema: str, key: str, order: tuple[str, ...] = ()) -> None:
    """Store ``docs`` in the table at ``path``: each replaces the one with its ``key`` as a whole, or is added.

    ``docs`` have each key once. With ``order``, a stored document that is greater in these columns stays.
    The changed parts are written beside the table first and take the place of the old ones when complete,
    so storing the same documents again changes nothing. If that last step fails, the parts beside remain.
    """
    spark = docs.sparkSession
    new = _with_part(docs, schema, key)
    parts = [r[0] for r in new.select(_PART).distinct().collect()]
    if not parts:
        return
    old = spark.read.schema(f"{schema}, {_PART} int").parquet(path).where(F.col(_PART).isin(parts))
    if order:
        merged = newest(old.unionByName(new), key, *order)
    else:
        merged = old.join(new.select(key), key, "left_anti").select(*new.columns).unionByName(new)
    beside = new_run_dir(spark, "changed-documents")
    merged.write.partitionBy(_PART).parquet(beside)
    (spark.read.schema(f"{schema}, {_PART} int").parquet(beside).repartition(_PART)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(_PART).parquet(path))
    delete_now(spark, beside)


def newest(docs: DataFrame, key: str, *order: str | Column) -> DataFrame:
    """The row of each ``key`` that is greatest in ``order``."""
    return docs.groupBy(key).agg(F.max_by(F.struct(*docs.columns), F.struct(*order)).alias("row")).select("row.*")
