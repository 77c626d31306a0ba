"""Word counts with three tokenizers, partial-count merging and vocabulary statistics.

Every count is an ``explode`` followed by a ``groupBy().count()``: the partial aggregate
runs before the shuffle, so a very frequent token (the empty token, 'the') is combined in
each task and never concentrates rows in one reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.text import (WHITESPACE_CLASS, code_points, content_words, python_tuple_text,
                                    split_on_space, split_on_whitespace, strip_whitespace,
                                    without_stop_words, word_tokens)


def count_tokens(lines: DataFrame, tokens: Column) -> DataFrame:
    """(word, n) for an array-valued tokenizer over each line."""
    return (lines.select(F.explode(tokens).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")))


def word_count_space(lines: DataFrame, col: str = "value") -> DataFrame:
    return count_tokens(lines, split_on_space(col))


def word_count_whitespace(lines: DataFrame, col: str = "value") -> DataFrame:
    return count_tokens(lines, split_on_whitespace(col))


def word_count_regex(lines: DataFrame, col: str = "value") -> DataFrame:
    return count_tokens(lines, word_tokens(col))


def frequent_words(counts: DataFrame, threshold: int = 1) -> DataFrame:
    return counts.where(F.col("n") >= threshold)


def vocabulary_char_counts(counts: DataFrame) -> DataFrame:
    """Code-point counts over the distinct words, each word once whatever its count."""
    return (counts.select(F.explode(code_points("word")).alias("char"))
            .groupBy("char").agg(F.count(F.lit(1)).alias("n")))


_COUNT_TEXT = "^[" + WHITESPACE_CLASS + "]*[+-]?[0-9]+[" + WHITESPACE_CLASS + "]*$"


def merge_counts(lines: DataFrame, col: str = "value") -> DataFrame:
    """Sum 'word<TAB>count' lines per word, skipping malformed lines.

    A line is stripped, split at its first tab, and kept only when the word is not empty
    and the rest is a signed integer with optional surrounding white space.
    """
    parts = F.split(strip_whitespace(col), "\t", 2)
    fields = lines.select(parts.getItem(0).alias("word"),
                          F.when(F.size(parts) == 2, parts.getItem(1)).alias("rest"))
    valid = fields.where((F.length("word") > 0) & F.col("rest").rlike(_COUNT_TEXT))
    return (valid.select("word", strip_whitespace("rest").try_cast("bigint").alias("k"))
            .where(F.col("k").isNotNull())
            .groupBy("word").agg(F.sum("k").alias("n")))


def stop_word_lines(lines: DataFrame, keys: list[str], col: str = "value") -> DataFrame:
    return lines.select(*keys, without_stop_words(col).alias("text"))


def keywords(lines: DataFrame, file: str = "path", col: str = "value", most: int = 10) -> DataFrame:
    """The words that best set each file apart: ``n x ln((files + 1) / (files with the word + 1))``.

    Words are counted per file before anything else is joined or ranked, and each task keeps only the
    best of a file before they meet.
    """
    total = lines.select(F.count_distinct(file)).scalar()
    counts = (lines.select(file, F.explode(content_words(col)).alias("word"))
              .groupBy(file, "word").agg(F.count(F.lit(1)).alias("n")))
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("files"))
    score = F.round(F.col("n") * F.log((total + 1) / (F.col("files") + 1)), 6)
    best = Window.partitionBy(file).orderBy(F.col("score").desc(), F.col("word"))
    ranked = counts.join(spread, "word").withColumn("score", score).withColumn("rank", F.row_number().over(best))
    return ranked.where(F.col("rank") <= most).select(file, "rank", "word", "n", "files", "score")


STYLES = ("tuple", "tab", "colon")


def count_lines(counts: DataFrame, style: str) -> Column:
    """The text line for a (word, n) count in one output style."""
    if style == "tuple":
        return python_tuple_text("word", "n")
    if style == "tab":
        return F.concat(F.col("word"), F.lit("\t"), F.col("n").cast("string"))
    if style == "colon":
        return F.concat(F.col("word"), F.lit(": "), F.col("n").cast("string"))
    raise ValueError(f"unknown style {style!r}")


def text_index(lines: DataFrame) -> DataFrame:
    """For every word and file that holds it, its occurrences ``n`` and the ``lines`` that hold it, in order.

    Words are those that ``stop_word_lines`` leaves. They are counted per line first, so that a line
    number is gathered once however often it has the word.
    """
    words = stop_word_lines(lines, ["path", "line_no"]).select("path", "line_no", F.explode(F.split("text", " ")).alias("word"))
    counts = words.where("word <> ''").groupBy("word", "path", "line_no").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy("word", "path").agg(F.sum("n").alias("n"), F.sort_array(F.collect_list(F.col("line_no").cast("int"))).alias("lines"))
