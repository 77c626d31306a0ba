"""Removal of passages of whole lines that repeat across or within documents.

A suffix array over the documents' sequences of lines is built by prefix doubling: the rank of the
first 2k lines of a suffix follows from the rank of its first k lines and that of the next k. All
suffixes of one rank form an interval of the array that shares these lines, so two ranks that overlap
name the interval for a common prefix of any length. Of the copies in an interval the one that comes
first, by document id, stays, and later ones are deleted.

Only runs of at least ``MIN_WORDS`` words count, so common short lines stay. Each line of a longer
repeated run lies in a shortest run of that many words that begins or ends within it, so the intervals
at this depth reveal the longest runs too. They share at most ``MIN_WORDS`` lines, which bounds the
number of doublings.

Lines that occur once end every repeated run. Only the stretches between them are ranked, and a suffix
that shares its prefix with no other takes no further part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.components import Scratch, row_code, with_marks, written
from tessera.llm.contamination import with_text
from tessera.operators.ordering import number_rows
from tessera.sources.tables import table_path

MIN_WORDS = 50


def text_lines(text: Column) -> Column:
    """Lines of a text that hold more than white space, each with its place ``at`` among all lines."""
    lines = F.transform(F.split(text, "\n", -1), lambda line, i: F.struct(line.alias("line"), i.alias("at")))
    return F.filter(lines, lambda x: x["line"].rlike(r"\S"))


def repeating_stretches(docs: DataFrame, min_words: int, scratch: Scratch) -> DataFrame:
    """Lines that occur more than once, where at least ``min_words`` words of such lines follow each other.

    Columns ``doc_id``, ``code`` (see ``row_code``), ``stretch``, the line's number ``line`` among those
    with words, its place ``at`` among all lines, its ``words``, and two hashes: ``rank0`` and ``check``.
    """
    found = F.transform(text_lines(F.col("text")), lambda x, i: F.struct(
        i.alias("line"), x["at"].alias("at"), F.regexp_count(x["line"], F.lit(r"\S+")).alias("words"),
        F.xxhash64(x["line"]).alias("rank0"), F.hash(x["line"]).alias("check")))
    lines = docs.select("doc_id", row_code().alias("code"), F.explode(found).alias("x")).select("doc_id", "code", "x.*")
    lines = scratch.write(lines, "lines")
    place = F.xxhash64("code", "line")
    repeated = lines.groupBy("rank0").agg(F.min(place).alias("a"), F.max(place).alias("b")).where("a <> b")
    lines = lines.join(repeated.select("rank0"), "rank0", "left_semi").distinct()
    row = F.row_number().over(Window.partitionBy("code").orderBy("line"))
    total = F.sum("words").over(Window.partitionBy("code", "stretch"))
    return (lines.withColumn("stretch", F.col("line") - row).withColumn("total", total)
            .where(F.col("total") >= min_words).drop("total"))


def suffix_ranks(lines: DataFrame, levels: int, scratch: Scratch) -> DataFrame:
    """``lines`` with ``rank1``, ``rank2`` and so on: the ranks of the 2, 4, ... lines that begin at each.

    Equal runs share a rank, and ranks are in the order of the runs. Runs without a copy, or that
    would leave their stretch, have none.
    """
    lines = scratch.write(lines, "suffixes")
    following = Window.partitionBy("code", "stretch").orderBy("line")
    for k in range(levels - 1):
        # Suffixes without a rank are spread over all tasks of the join.
        first = F.coalesce(f"rank{k}", F.xxhash64("code", "line")).alias("first")
        second = F.when(F.col(f"rank{k}").isNotNull(), F.lead(f"rank{k}", 1 << k).over(following)).alias("second")
        halves = lines.select("*", first, second)
        shared = halves.where("second is not null").groupBy("first", "second").count().where("count > 1").drop("count")
        ranks = number_rows(shared, [F.col("first"), F.col("second")], f"rank{k + 1}",
                            int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions")))
        lines = scratch.write(halves.join(ranks, ["first", "second"], "left").drop("first", "second"), "suffixes")
    return lines


def line_runs(docs: DataFrame, min_words: int, scratch: Scratch) -> DataFrame:
    """The shortest runs of at least ``min_words`` words that begin or end at a line and may have copies.

    Columns ``doc_id``, ``code`` (see ``row_code``), ``start`` of the run, the places ``at`` of its lines in
    the text, and ``interval``, which equal runs share.
    """
    levels = max(1, min_words.bit_length())
    ranked = suffix_ranks(repeating_stretches(docs, min_words, scratch), levels, scratch)
    fields = ["line", "at", "words", "check", *(f"rank{k}" for k in range(levels))]
    rows = ranked.groupBy("doc_id", "code", "stretch").agg(F.sort_array(F.collect_list(F.struct(*fields))).alias("x"))
    rows = rows.select("doc_id", "code", *(F.col(f"x.{name}").alias(name) for name in fields)).withColumnRenamed("words", "words0")
    for k in range(levels - 1):
        words, ahead = F.col(f"words{k}"), 1 << k
        rows = rows.withColumn(f"words{k + 1}", F.transform(words, lambda x, i: x + F.get(words, i + ahead)))

    def shortest(forward: bool) -> Column:
        """Per line, the run that begins or ends there: as many lines as stay short, and one more."""
        def extended(state: Column, k: int) -> Column:
            def extend(s: Column, i: Column) -> Column:
                at = i + s["lines"] if forward else i - s["lines"] - ((1 << k) - 1)
                words = s["words"] + F.get(F.col(f"words{k}"), at)
                longer = F.struct((s["lines"] + (1 << k)).alias("lines"), words.alias("words"))
                return F.when(words < min_words, longer).otherwise(s)
            return F.transform(state, extend)

        state = F.transform("line", lambda _: F.struct(F.lit(0).alias("lines"), F.lit(0).alias("words")))
        for k in reversed(range(levels)):
            state = extended(state, k)
        return F.transform(state, lambda s, i: F.struct(
            (i if forward else i - s["lines"]).alias("start"), (s["lines"] + 1).alias("lines")))

    # A run that ends at a line is left out if it is also the shortest one that begins where it does.
    rows = rows.select("*", shortest(True).alias("forward"), shortest(False).alias("backward"))
    other = F.filter("backward", lambda r: (r["start"] >= 0) & (F.get(F.col("forward"), r["start"])["lines"] != r["lines"]))
    runs = F.filter(F.concat("forward", other), lambda r: r["start"] + r["lines"] <= F.size("line"))

    def interval(run: Column) -> Column:
        """Number of lines, the ranks of the two parts that cover them, and a second hash of the lines."""
        parts = F.lit(None).cast("struct<first:bigint,last:bigint>")
        for k in range(levels):
            rank = F.col(f"rank{k}")
            both = F.struct(F.get(rank, run["start"]).alias("first"),
                            F.get(rank, run["start"] + run["lines"] - (1 << k)).alias("last"))
            parts = F.when(run["lines"] >= (1 << k), both).otherwise(parts)
        return F.struct(run["lines"].alias("lines"), parts["first"].alias("first"), parts["last"].alias("last"),
                        F.hash(F.slice("check", run["start"] + 1, run["lines"])).alias("check"))

    named = F.transform(runs, lambda r: F.struct(
        F.get(F.col("line"), r["start"]).alias("start"), F.slice("at", r["start"] + 1, r["lines"]).alias("at"),
        interval(r).alias("interval")))
    shared = F.filter(named, lambda r: r["interval"]["first"].isNotNull() & r["interval"]["last"].isNotNull())
    return rows.select("doc_id", "code", F.explode(shared).alias("run")).select("doc_id", "code", "run.*")


def repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Lines to delete: ``code`` (see ``row_code``) and ``repeats``, their places in the text, for documents that have any."""
    with Scratch(docs.sparkSession) as scratch:
        runs = scratch.write(line_runs(docs, min_words, scratch), "line-runs")
        place = F.struct("doc_id", "code", "start")
        first = (runs.groupBy("interval").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n"))
                 .where("n > 1").drop("n"))
        later = runs.join(first, "interval").where(~place.eqNullSafe(F.col("first")))
        repeats = F.array_distinct(F.flatten(F.collect_set("at")))
        return written(later.groupBy("code").agg(repeats.alias("repeats")), "repeated-lines")


def drop_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` as structs ``row``, with ``cut``, the text without later copies, and ``n_removed`` lines.

    All other lines stay as they are, blank ones too; null and empty texts are unchanged. Rows that agree
    in id and text are one document: they are no copies of each other and are edited alike. The time that
    a text takes grows with its length, whatever the number of its lines.
    """
    marked, others = with_marks(docs, repeated_lines(docs, min_words))
    lines = F.split("row.text", "\n", -1)
    left = F.sort_array(F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("repeats")))
    marked = marked.select("row", F.size("repeats").cast("long").alias("n_removed"),
                           F.explode(F.array(F.struct(lines.alias("lines"), left.alias("left")))).alias("t"))
    cut = F.array_join(F.transform("t.left", lambda i: F.get("t.lines", i)), "\n")
    return marked.select("row", "n_removed", cut.alias("cut")).unionByName(
        others.select("row", F.lit(0).cast("long").alias("n_removed"), F.col("row.text").alias("cut")))


def without_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` without later copies of passages; documents of which nothing remains are dropped."""
    rows = drop_repeated_lines(docs, min_words)
    return with_text(rows.where((F.col("n_removed") == 0) | F.col("cut").rlike(r"\S")), docs.columns)


def document_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's text without repeated passages, and the number of lines removed."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    return drop_repeated_lines(docs).select("row.doc_id", "n_removed", F.col("cut").alias("text"))
