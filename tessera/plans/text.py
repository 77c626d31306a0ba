"""Text jobs over text_lines, partial_counts and text files."""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import wordcount as wc
from tessera.session import build_session, ensure_checkpoint_dir, new_run_dir
from tessera.sources.tables import read_table
from tessera.sources.text import read_lines, write_lines


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_lines")


def word_count_space(spark: SparkSession, data_dir: str) -> DataFrame:
    """(word, n) with tokens between single spaces, empty tokens included."""
    return wc.word_count_space(_lines(spark, data_dir))


def word_count_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """(word, n) with tokens separated by runs of Unicode white space."""
    return wc.word_count_whitespace(_lines(spark, data_dir))


def word_count_regex(spark: SparkSession, data_dir: str) -> DataFrame:
    """(word, n) with tokens made of letters, digits, '_' and apostrophes."""
    return wc.word_count_regex(_lines(spark, data_dir))


def frequent_words(spark: SparkSession, data_dir: str, threshold: int = 1) -> DataFrame:
    """Single-space word counts that reach ``threshold``."""
    return wc.frequent_words(wc.word_count_space(_lines(spark, data_dir)), threshold)


def vocabulary_char_counts(spark: SparkSession, data_dir: str, threshold: int = 1) -> DataFrame:
    """(char, n): code points over the distinct frequent words, each word once."""
    words = wc.frequent_words(wc.word_count_space(_lines(spark, data_dir)), threshold)
    return wc.vocabulary_char_counts(words)


def merge_partial_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(word, n): 'word<TAB>count' lines summed per word, malformed lines skipped."""
    return wc.merge_counts(read_table(spark, data_dir, "partial_counts"))


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """(path, line_no, text): each line as lower-case letter words without stop words."""
    return wc.stop_word_lines(_lines(spark, data_dir), ["path", "line_no"])


def build_text_index(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write the full-text index of all files to ``output``, a new folder, and return it.

    Its files hold ranges of words in order, so a search for a word reads only the part that has it.
    """
    output = output or new_run_dir(spark, "text-index")
    index = wc.text_index(_lines(spark, data_dir))
    index.repartitionByRange("word", "path").sortWithinPartitions("word", "path").write.parquet(output)
    return spark.read.parquet(output)


def file_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """(path, rank, word, n, files, score): the ten words that best set each file apart."""
    return wc.keywords(_lines(spark, data_dir))


def tab_word_count_job(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """White-space word counts written as 'word<TAB>n' lines into a new folder; returns the
    lines read back from it."""
    out = output_path or new_run_dir(spark, "tab-word-counts")
    counts = wc.word_count_whitespace(_lines(spark, data_dir))
    write_lines(counts.select(wc.count_lines(counts, "tab").alias("line")), "line", out)
    return spark.read.text(out).select(F.col("value").alias("line"))


def write_word_counts(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """Regex word counts rendered in the tuple, tab and colon styles, each written to its
    own new folder; returns (style, word, line) for every written line."""
    ensure_checkpoint_dir(spark)
    root = output_root or new_run_dir(spark, "word-count-styles")
    counts = wc.word_count_regex(_lines(spark, data_dir)).checkpoint()
    for style in wc.STYLES:
        write_lines(counts.select(wc.count_lines(counts, style).alias("line")), "line",
                    f"{root}/{style}")
    return (counts.select(F.explode(F.array(*[
        F.struct(F.lit(s).alias("style"), F.col("word"), wc.count_lines(counts, s).alias("line"))
        for s in wc.STYLES])).alias("r")).select("r.*"))


def word_count_to_folder(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Count regex tokens over every line under ``input_path`` and write one
    "('word', n)" line per word into the new folder ``output_path``; returns the lines."""
    counts = wc.word_count_regex(read_lines(spark, input_path))
    write_lines(counts.select(wc.count_lines(counts, "tuple").alias("line")), "line",
                output_path)
    return spark.read.text(output_path).select(F.col("value").alias("line"))


def main(argv: list[str] | None = None) -> int:
    """Command line: ``python -m tessera.plans.text INPUT OUTPUT``."""
    args = sys.argv[1:] if argv is None else argv
    if len(args) != 2:
        print("usage: python -m tessera.plans.text INPUT OUTPUT", file=sys.stderr)
        return 2
    spark = build_session("word-count")
    n = word_count_to_folder(spark, args[0], args[1]).count()
    print(f"wrote {n} words to {args[1]}")
    return 0


if __name__ == "__main__":
    raise SystemExit(main())


# Expected results as DuckDB SQL. RE2 reads the same character classes as the jobs.
_WS = ("\\t-\\r\\x{1C}-\\x{1F} \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
       "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}")

WORD_COUNT_SPACE_SQL = """
SELECT word, COUNT(*) AS n
FROM (SELECT unnest(string_split(value, ' ')) AS word FROM text_lines)
GROUP BY word"""

WORD_COUNT_WHITESPACE_SQL = f"""
SELECT word, COUNT(*) AS n
FROM (SELECT unnest(regexp_extract_all(value, '[^{_WS}]+')) AS word FROM text_lines)
GROUP BY word"""

WORD_COUNT_REGEX_SQL = """
SELECT word, COUNT(*) AS n
FROM (SELECT unnest(regexp_extract_all(value, '[\\p{L}\\p{N}_'']+')) AS word
      FROM text_lines)
GROUP BY word"""

FREQUENT_WORDS_SQL = f"""
SELECT * FROM ({WORD_COUNT_SPACE_SQL}) WHERE n >= 1"""

VOCABULARY_CHAR_COUNTS_SQL = f"""
SELECT ch AS char, COUNT(*) AS n
FROM (SELECT unnest(regexp_extract_all(word, '(?s).')) AS ch FROM ({FREQUENT_WORDS_SQL}))
GROUP BY ch"""

MERGE_PARTIAL_COUNTS_SQL = f"""
WITH s AS (SELECT regexp_replace(value, '^[{_WS}]+|[{_WS}]+$', '', 'g') AS line
           FROM partial_counts),
p AS (SELECT CASE WHEN strpos(line, chr(9)) > 0
                  THEN substr(line, 1, strpos(line, chr(9)) - 1) END AS word,
             CASE WHEN strpos(line, chr(9)) > 0
                  THEN substr(line, strpos(line, chr(9)) + 1) END AS rest
      FROM s)
SELECT word, CAST(SUM(TRY_CAST(regexp_replace(rest, '^[{_WS}]+|[{_WS}]+$', '', 'g')
                               AS BIGINT)) AS BIGINT) AS n
FROM p
WHERE length(word) > 0 AND regexp_full_match(rest, '[{_WS}]*[+-]?[0-9]+[{_WS}]*')
GROUP BY word"""

_TUPLE = ("CASE WHEN contains(word, '''') THEN '(\"' || word || '\", ' || n || ')' "
          "ELSE '(''' || word || ''', ' || n || ')' END")

WORD_COUNT_TO_FOLDER_SQL = f"""
SELECT {_TUPLE} AS line FROM ({WORD_COUNT_REGEX_SQL})"""

TAB_WORD_COUNT_JOB_SQL = f"""
SELECT word || chr(9) || n AS line FROM ({WORD_COUNT_WHITESPACE_SQL})"""

WRITE_WORD_COUNTS_SQL = f"""
WITH c AS ({WORD_COUNT_REGEX_SQL})
SELECT 'tuple' AS style, word, {_TUPLE} AS line FROM c
UNION ALL SELECT 'tab', word, word || chr(9) || n FROM c
UNION ALL SELECT 'colon', word, word || ': ' || n FROM c"""

_STOP = ", ".join("'" + w + "'" for w in [
    "a", "an", "and", "are", "as", "at", "be", "but", "by", "for", "if", "in", "into", "is",
    "it", "no", "not", "of", "on", "or", "such", "that", "the", "their", "then", "there",
    "these", "they", "this", "to", "was", "will", "with"])

REMOVE_STOP_WORDS_SQL = f"""
SELECT path, line_no,
       array_to_string(list_filter(
           list_transform(regexp_extract_all(value, '\\p{{L}}+'),
                          lambda t: lower(translate(t, 'İΣ', 'iσ'))),
           lambda t: NOT list_contains([{_STOP}], t)), ' ') AS text
FROM text_lines"""

FILE_KEYWORDS_SQL = f"""
WITH words AS (SELECT path, unnest(string_split(text, ' ')) AS word FROM ({REMOVE_STOP_WORDS_SQL})),
counts AS (SELECT path, word, count(*) AS n FROM words WHERE word <> '' GROUP BY ALL),
scored AS (SELECT *, count(*) OVER (PARTITION BY word) AS files,
                  round(n * ln(((SELECT count(DISTINCT path) FROM text_lines) + 1) / (files + 1)), 6) AS score
           FROM counts)
SELECT path, row_number() OVER (PARTITION BY path ORDER BY score DESC, word) AS rank, word, n, files, score
FROM scored QUALIFY rank <= 10"""

BUILD_TEXT_INDEX_SQL = f"""
WITH w AS (SELECT path, line_no, unnest(string_split(text, ' ')) AS word FROM ({REMOVE_STOP_WORDS_SQL}))
SELECT word, path, count(*) AS n, list_sort(list(DISTINCT CAST(line_no AS INTEGER))) AS lines
FROM w WHERE word <> '' GROUP BY ALL"""
