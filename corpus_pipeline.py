"""Preparation of a training corpus from the documents table, stage by stage.

Junk goes first, then passages that repeat, near duplicates and benchmark passages; what remains is
encoded. Each stage works on what the one before has written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import quality
from tessera.llm.components import written
from tessera.llm.contamination import cut_passages
from tessera.llm.line_runs import without_repeated_lines
from tessera.llm.pieces import default_model, encode_pieces
from tessera.llm.similar_texts import one_of_each_group
from tessera.sources.tables import table_path


def keep_clean_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject."""
    return docs.where(quality.quality_score(docs, quality.fit_quality_model(docs)) >= quality.THRESHOLD)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that repeat an earlier passage."""
    return without_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of similar texts."""
    return one_of_each_group(docs)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return cut_passages(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of each document, and whether they decode to its text again."""
    pieces = docs.select("doc_id", "text", encode_pieces(docs, default_model()).alias("pieces"))
    exact = F.col("pieces.decoded") == F.coalesce("text", F.lit(""))
    return pieces.select("doc_id", F.col("pieces.ids").alias("ids"), exact.alias("exact"))


STAGES = [
    ("quality classifier", keep_clean_texts),
    ("line dedup", drop_repeated_passages),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("benchmark decontamination", cut_benchmark_passages),
    ("piece encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result but the last is written to the shared folder."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-").lower())
    return STAGES[-1][1](spark, docs, sf_dir)
