import os
import tempfile

import pytest

from tessera.operators import names as name_ops
from tessera.operators import wordcount as wc
from tessera.plans import names, text
from tessera.sources.text import write_lines
from tests.oracle import assert_same, duck

TEXT_CASES = ["word_count_space", "word_count_whitespace", "word_count_regex",
              "frequent_words", "vocabulary_char_counts", "merge_partial_counts",
              "remove_stop_words", "file_keywords"]
NAME_CASES = ["names_in_order", "drop_empty_names", "nth_nonempty_name",
              "uppercase_names", "names_by_initial"]


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("name", TEXT_CASES)
def test_text_job_matches_sql(spark, request, which, name):
    d = request.getfixturevalue(which)
    assert_same(getattr(text, name)(spark, d), duck(d), getattr(text, name.upper() + "_SQL"))


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("name", NAME_CASES)
def test_names_job_matches_sql(spark, request, which, name):
    d = request.getfixturevalue(which)
    assert_same(getattr(names, name)(spark, d), duck(d), getattr(names, name.upper() + "_SQL"))


def _lines(spark, values):
    return spark.createDataFrame([(v,) for v in values], "value string")


def test_three_tokenizers_differ(spark):
    lines = _lines(spark, ["a  b", "", "a, it's"])
    space = dict(wc.word_count_space(lines).collect())
    assert space == {"": 2, "a": 1, "b": 1, "a,": 1, "it's": 1}
    assert dict(wc.word_count_whitespace(lines).collect()) == {"a": 1, "b": 1, "a,": 1, "it's": 1}
    assert dict(wc.word_count_regex(lines).collect()) == {"a": 2, "b": 1, "it's": 1}
    assert sorted(dict(wc.word_count_regex(_lines(spark, ["l'été über_1", "3.5"]))
                       .collect())) == ["3", "5", "l'été", "über_1"]


def test_whitespace_variants(spark):
    lines = _lines(spark, ["x y　z\tw", "   ", "  lead trail  "])
    assert dict(wc.word_count_whitespace(lines).collect()) == {
        "x": 1, "y": 1, "z": 1, "w": 1, "lead": 1, "trail": 1}


def test_vocabulary_counts_distinct_words(spark):
    counts = spark.createDataFrame([("aab", 5), ("b", 1), ("", 3)], "word string, n bigint")
    assert dict(wc.vocabulary_char_counts(counts).collect()) == {"a": 2, "b": 2}


def test_merge_counts_skips_malformed(spark):
    lines = _lines(spark, ["a\t2", "b\tx", "a\t3", "c", "d\t3.5", " e\t-4 ", "f\t3\t1",
                           "\t5", "g\t NaN", "h\t 7", ""])
    assert dict(wc.merge_counts(lines).collect()) == {"a": 5, "e": -4, "h": 7}


def test_stop_words(spark):
    df = spark.createDataFrame([(1, "The cat, and 2 Dogs"), (2, "İSTANBUL ΟΔΟΣ"), (3, "a an")],
                               "line_no int, value string")
    got = dict((r.line_no, r.text) for r in wc.stop_word_lines(df, ["line_no"]).collect())
    assert got == {1: "cat dogs", 2: "istanbul οδοσ", 3: ""}


def test_tuple_lines(spark):
    counts = spark.createDataFrame([("it's", 2), ("word", 3)], "word string, n bigint")
    got = sorted(r[0] for r in counts.select(wc.count_lines(counts, "tuple")).collect())
    assert got == ['("it\'s", 2)', "('word', 3)"]


def test_word_count_to_folder_round_trip(spark):
    root = tempfile.mkdtemp(prefix="wc-")
    src = os.path.join(root, "in")
    write_lines(_lines(spark, ["it's a test", "", "a test"]), "value", src)
    out = os.path.join(root, "out")
    got = sorted(r.line for r in text.word_count_to_folder(spark, src, out).collect())
    assert got == ['("it\'s", 1)', "('a', 2)", "('test', 2)"]
    with pytest.raises(Exception):
        text.word_count_to_folder(spark, src, out)


def test_command_line_needs_two_arguments():
    assert text.main(["only-one"]) == 2


def test_names_edge_cases(spark):
    df = spark.createDataFrame([(1, "ß"), (2, ""), (3, " x"), (4, None), (5, "ıa"), (6, "ß")],
                               "pos long, value string")
    assert [r.value for r in name_ops.uppercase_names(df).orderBy("pos").collect()] == \
        ["SS", "", " X", None, "IA", "SS"]
    groups = {r.initial: r["values"] for r in name_ops.group_by_initial(df).collect()}
    assert groups == {"S": ["SS", "SS"], " ": [" X"], "I": ["IA"]}
    assert name_ops.nth_item(name_ops.non_empty(df), "pos", 2).first().pos == 3
    assert name_ops.nth_item(name_ops.non_empty(df), "pos", 9).count() == 0


def test_tab_lines_merge_back_to_counts(spark, small_dir):
    lines = text.tab_word_count_job(spark, small_dir).withColumnRenamed("line", "value")
    merged = sorted(wc.merge_counts(lines).collect())
    direct = sorted(text.word_count_whitespace(spark, small_dir).collect())
    assert merged == direct
