"""Benchmark passages in training documents: found by word windows, reported, and cut out.

A window is ten consecutive words of a benchmark item, or a whole shorter item. Windows of the
documents meet those of the benchmark in an equality join on a 64-bit fingerprint; a second, 32-bit
fingerprint of the same words verifies each hit. Spark broadcasts the benchmark's windows while
they are few and shuffles both sides once they are not.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.components import row_code, with_marks
from tessera.sources.tables import table_path

WINDOW = 10
#: Runs of ASCII letters and digits and of all characters beyond ASCII. Java matches this list of ranges
#: several times as fast as the same set written as a negation.
WORD = r"[a-z0-9A-Z\x{80}-\x{10FFFF}]+"


def split_words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD), F.lit(0))


def word_codes(text: Column) -> Column:
    """Hashes of the words of a text, ASCII letters in lower case."""
    lower = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.transform(split_words(lower), lambda w: F.xxhash64(w))


def _windows(texts: DataFrame) -> DataFrame:
    """All runs of ``length`` words: ``codes`` gives way to ``at``, a run's first word, ``code`` and ``check``.

    Each run is a row before it is hashed, so that Spark compiles the hashing together with the join.
    """
    starts = F.when(F.size("codes") >= F.col("length"), F.sequence(F.lit(0), F.size("codes") - F.col("length")))
    run = F.slice("codes", F.col("at") + 1, F.col("length"))
    return (texts.withColumn("at", F.explode(starts))
            .withColumns({"code": F.xxhash64(run), "check": F.hash(run)}).drop("codes"))


def _benchmark_windows(items: DataFrame) -> DataFrame:
    """Distinct windows of all items, each with the ids of the items that hold it."""
    codes = items.select("item_id", word_codes(F.col("text")).alias("codes")).where("size(codes) > 0")
    return (_windows(codes.withColumn("length", F.least(F.size("codes"), F.lit(WINDOW))))
            .groupBy("length", "code", "check").agg(F.collect_set("item_id").alias("items")))


def passage_hits(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Hit words and items of each contaminated document.

    Columns ``doc_id``, ``version`` (a hash of the text, so documents that share an id stay apart),
    ``hits`` (positions of the words inside any occurring window) and ``items``.
    """
    known = _benchmark_windows(items)
    lengths = sorted(r[0] for r in known.select("length").distinct().collect())
    codes = docs.select("doc_id", F.xxhash64("text").alias("version"), word_codes(F.col("text")).alias("codes"))
    lengths = F.array(*map(F.lit, lengths or [WINDOW]))
    found = _windows(codes.withColumn("length", F.explode(lengths))).join(known, ["length", "code", "check"])
    inside = F.flatten(F.transform(F.collect_set(F.struct("at", "length")),
                                   lambda w: F.sequence(w["at"], w["at"] + w["length"] - 1)))
    return found.groupBy("doc_id", "version").agg(
        F.array_distinct(inside).alias("hits"), F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"))


def _with_hits(docs: DataFrame, hits: DataFrame) -> DataFrame:
    """Left join of ``docs`` (``doc_id``, ``version``, ...) with their hits; null ids match too."""
    hits = hits.withColumnsRenamed({"doc_id": "_id", "version": "_version"})
    return docs.join(hits, docs.doc_id.eqNullSafe(hits._id) & (docs.version == hits._version), "left")


def contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """One row per document: its words, hit words and benchmark items, as counts and a digest.

    Null and empty texts have no words. ``items_sha256`` is the digest of the item ids, sorted as
    strings and joined by commas; other columns of ``docs`` are ignored.
    """
    counts = docs.select("doc_id", F.xxhash64("text").alias("version"),
                         F.coalesce(F.size(split_words(F.col("text"))), F.lit(0)).cast("long").alias("n_words"))
    counts = counts.withColumn("n_words", F.greatest("n_words", F.lit(0)))
    none = F.array().cast("array<string>")
    ids = F.array_sort(F.coalesce(F.col("items").cast("array<string>"), none))
    n_hit = F.coalesce(F.size("hits"), F.lit(0))
    return _with_hits(counts, passage_hits(docs, items)).select(
        "doc_id", "n_words", F.greatest(n_hit, F.lit(0)).cast("long").alias("n_hit"),
        F.size(ids).cast("long").alias("n_items"), F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"))


def cut_passages(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` with the hit words cut out of ``text``; clean documents stay as they are.

    Documents of which no word remains are dropped. All columns are kept; ``n_chars`` is renewed.
    """
    hits = passage_hits(docs, items).select(row_code("version").alias("code"), "hits")
    marked, clean = with_marks(docs, hits)
    text, hits = F.col("row.text"), F.col("hits")
    gaps, words = F.split(text, WORD, -1), split_words(text)
    # Kept are all other words with the gap before them, and the gap before each run of hit words. Even
    # numbers stand for a gap alone, odd ones for a gap with its word; the gap at the end has none.
    others = F.transform(F.array_except(F.sequence(F.lit(0), F.size(words)), hits), lambda i: i * 2 + 1)
    starts = F.transform(F.array_except(hits, F.transform(hits, lambda i: i + 1)), lambda i: i * 2)
    pieces = F.struct(gaps.alias("gaps"), words.alias("words"), F.sort_array(F.concat(others, starts)).alias("kept"))
    marked = marked.where(F.size(hits) < F.size(words)).select("row", F.explode(F.array(pieces)).alias("p"))
    cut = F.transform("p.kept", lambda i: F.concat(F.get("p.gaps", F.floor(i / 2).cast("int")), F.when(
        i % 2 == 1, F.coalesce(F.get("p.words", F.floor(i / 2).cast("int")), F.lit(""))).otherwise("")))
    return with_text(marked.withColumn("cut", F.array_join(cut, "")), docs.columns).unionByName(clean.select("row.*"))


def with_text(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Columns of the struct ``row`` with ``cut`` as the new text and its length as ``n_chars``."""
    new = {"text": F.col("cut"), "n_chars": F.length("cut").cast("long")}
    return rows.select(*[new.get(c, F.col("row")[c]).alias(c) for c in columns])


def document_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Passages of the benchmark in every document."""
    return contamination(spark.read.parquet(table_path(sf_dir, "documents")),
                         spark.read.parquet(table_path(sf_dir, "benchmark")))
