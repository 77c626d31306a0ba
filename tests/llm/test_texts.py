"""Text operators against brute force on small tables with odd rows."""

from __future__ import annotations

import os
import pickle
import re
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest
import sentencepiece

from tessera.llm import contamination, language, line_runs, pieces, quality, similar_texts, toxicity
from tessera.llm.label_model import FOR, LabelModel

DOCS = "doc_id bigint, text string, row string, version string"
RANDOM = np.random.default_rng(3)
WORDS = [f"w{i}" for i in range(400)]


def words(n: int) -> str:
    return " ".join(RANDOM.choice(WORDS, n))


@pytest.fixture(scope="module")
def rows():
    """Invented texts: copies, near copies, shared lines, short and long texts, nulls, repeated rows and keys."""
    long, line = words(300).split(), words(60)
    near = [" ".join(w if i != k * 9 else "changed" for i, w in enumerate(long)) for k in range(12)]
    texts = near + [" ".join(long)] * 3 + [f"{words(8)}\n{line}\n{words(9)}" for _ in range(6)]
    texts += [None, "", "  \n ", "one", "One", "a b c d", "A  b\tc d", "a b c e", words(5000), "ÉTÉ été", "!!! ... ###"]
    texts += [" ".join(f"s{i}" for i in range(n)) for n in (8, 9, 10, 11, 12, 13)]
    out = [(i, t) for i, t in enumerate(texts)]
    return out + [out[0], (5, "same id, other text"), (None, words(20)), (None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(*r, "extra", "extra") for r in rows], DOCS)


def expected_groups(rows):
    """Every pair compared: id, number of shingles and smallest id of the group of each row."""
    sets = []
    for _, text in rows:
        w = (text or "").encode().lower().split()
        sets.append({tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    part = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                part = [part[j] if p == part[i] else p for p in part]
    least = defaultdict(list)
    for p, (i, _) in zip(part, rows):
        least[p] += [] if i is None else [i]
    return [(i, len(s), min(least[p], default=None) if s else i) for (i, _), s, p in zip(rows, sets, part)]


def test_similar_groups(docs, rows):
    expected = expected_groups(rows)
    got = [(r.doc_id, r.n_shingles, r.component_id) for r in similar_texts.similar_groups(docs).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    kept = similar_texts.one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert kept.where("text is not null").count() < docs.where("text is not null").count()


def test_similar_groups_among_texts_that_share_much(spark):
    """Invented texts: edited copies of one text, some too far from it, and others around one long passage."""
    base, passage = words(150).split(), words(100)
    texts = []
    for k in range(150):
        edits = set(RANDOM.integers(0, 150, k // 12).tolist())
        texts.append(" ".join(f"x{k}" if i in edits else w for i, w in enumerate(base)))
        texts.append(f"{passage} " + " ".join(f"y{k}-{i}" for i in range(5 + k // 4)))
    rows = list(enumerate(texts))
    table = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(6)
    found = similar_texts.similar_groups(table).select("doc_id", "n_shingles", "component_id")
    assert sorted(map(tuple, found.collect())) == sorted(expected_groups(rows))


def test_repeated_lines(docs, rows):
    order = sorted({r for r in rows if r[1]}, key=lambda r: (r[0] is not None, r[0] or 0))
    seen, removed = set(), {}
    for doc in order:
        lines = [x for x in doc[1].split("\n") if x.strip()]
        gone = set()
        for i in range(len(lines)):
            for j in range(i, len(lines)):
                run = "\n".join(lines[i:j + 1])
                if len(run.split()) >= line_runs.MIN_WORDS:
                    gone |= set(range(i, j + 1)) if run in seen else set()
                    seen.add(run)
        removed[doc] = len(gone)
    got = {(r.row.doc_id, r.row.text): r.n_removed for r in line_runs.drop_repeated_lines(docs).collect() if r.row.text}
    same_id = {k for k in got if sum(k[0] == x[0] for x in got) > 1}  # their order among themselves is open
    assert {k: v for k, v in got.items() if k not in same_id} == {k: v for k, v in removed.items() if k not in same_id}
    assert line_runs.without_repeated_lines(docs).columns == docs.columns


def test_contamination(spark, docs, rows):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    def split(text):
        return word.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    items = [(1, " ".join(rows[0][1].split()[20:45])), (2, "ONE"), (3, None), (4, "c, d"), (4, ""), (10, "w1 w2")]
    table = spark.createDataFrame(items, "item_id bigint, text string")
    expected = []
    for i, text in rows:
        w, hits, found = split(text), set(), set()
        for item, passage in items:
            p = split(passage)
            n = min(10, len(p))
            for k in range(len(w) - n + 1 if n else 0):
                if any(w[k:k + n] == p[m:m + n] for m in range(len(p) - n + 1)):
                    hits |= set(range(k, k + n))
                    found.add(str(item))
        expected.append((i, len(w), len(hits), len(found), sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hits)))
    assert sorted(map(tuple, contamination.contamination(docs, table).collect()), key=str) == sorted(expected, key=str)
    cut = contamination.cut_passages(docs, table)
    assert cut.columns == docs.columns
    assert not contamination.contamination(cut, table).where("contaminated").count()


def test_words_are_runs_of_letters_digits_and_all_beyond_ascii(spark):
    """Every ASCII character and the ends of the longer encodings, alone between two letters; the set is a list of ranges."""
    signs = [*map(chr, range(128)), "\x80", "é", "\u07ff", "\u0800", "\ud7ff", "\ue000", "\uffff", "\U00010000", "\U0010ffff"]
    table = spark.createDataFrame([(c, f"a{c}b") for c in signs], "sign string, text string")
    found = {r.sign: r.words for r in table.select("sign", contamination.split_words(table.text).alias("words")).collect()}
    assert found == {c: [f"a{c}b"] if c > "\x7f" or c.isalnum() else ["a", "b"] for c in signs}
    assert "^" not in contamination.WORD


def test_windows_are_hashed_as_rows(spark, docs, capsys):
    """Spark interprets the lambda functions of arrays, while it compiles what it does with rows."""
    items = spark.createDataFrame([(1, "one"), (2, words(30))], "item_id bigint, text string")
    contamination.passage_hits(docs, items).explain()
    plan = capsys.readouterr().out
    assert "xxhash64(slice(" in plan and "lambdafunction(struct(" not in plan


def test_pieces_match_the_library():
    model = pieces.default_model()
    codec, library = pieces.PieceCodec(model), sentencepiece.SentencePieceProcessor(model_proto=model)
    parts = ["a", " ", "  ", "\n", "\t", "é", "▁", "日本", "😀", "<s>", "\x00", "<0x41>", "1", "²", "the", " ", "."]
    for _ in range(2000):
        text = "".join(RANDOM.choice(parts, RANDOM.integers(1, 12)))
        assert codec.encode(text) == library.encode(text)
        ids = RANDOM.integers(3, 32000, 5).tolist()
        assert codec.decode(ids) == library.decode(ids)


def test_short_and_long_segments_merge_alike():
    """Both ways to find the best pair give the same pieces; letters drawn at random, with repeated pairs."""
    codec = pieces.PieceCodec(pieces.default_model())
    for size in (0, 1, 2, 9, 64, 65, 300):
        for letters in ("a", "ab", "etaoinshrdlu"):
            text = "".join(RANDOM.choice(list(letters), size))
            assert codec._merged_by_scan(list(text)) == codec._merged_by_agenda(list(text))
            assert codec.encode(text) == codec.library.encode(text)


def test_many_segments_are_merged_together():
    """Texts drawn at random, with characters that are no piece and words of all lengths in one batch."""
    codec = pieces.PieceCodec(pieces.default_model())
    letters = list("etaoinshrdlu" * 3 + "  .,\n\x00é日😀\u0378")
    texts = ["".join(RANDOM.choice(letters, size)) for size in RANDOM.integers(0, 400, 300)] + [None, "", "a" * 70]
    assert codec.encode_batch(texts) == [codec.library.encode(text or "") for text in texts]


def test_empty_tables_and_missing_labels(spark, docs):
    """Without rows or labels, models still score; texts without letters have no language."""
    empty = docs.limit(0)
    assert similar_texts.similar_groups(empty).count() == line_runs.drop_repeated_lines(empty).count() == 0
    model = quality.fit_quality_model(empty)
    assert docs.select(quality.quality_score(docs, model).alias("s")).where("s between 0 and 1").count() == docs.count()
    labelled = docs.selectExpr("*", "cast(null as int) toxic", "cast(null as string) lang")
    toxic = toxicity.fit_toxicity_model(docs, labelled)
    assert docs.select(toxicity.toxicity_score(docs, toxic).alias("s")).where("s < 0.7").count() == docs.count()
    found = docs.select(language.identify_language(docs, language.fit_language_model(labelled)).alias("p"))
    assert found.where("p.lang_pred = 'und' and p.score = 0").count() == docs.count()


@pytest.mark.parametrize("job, label, least", [
    (language.document_languages, "lang_pred = lang", 0.97),
    (toxicity.document_toxicity, "predicted = toxic", 0.95),
    (quality.document_quality, "int(kept) = quality", 0.97)])
def test_held_out_accuracy(spark, data_root, job, label, least):
    folder = os.path.join(data_root, "sf0.01")
    found = job(spark, folder)
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    truth = truth.join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    rows = found.join(truth, "doc_id").where("held_out" if "held_out" in found.columns else "true")
    assert rows.selectExpr(f"avg(int({label}))").first()[0] >= least


def test_junk_without_spaces_is_judged(spark):
    """Invented documents, junk ones made up of symbols: few words don't save a text from being scored."""
    junk = [" ".join("".join(RANDOM.choice(list("#*@~^|ab"), 12)) for _ in range(40)) for _ in range(60)]
    clean = [". ".join(words(9).replace("w", "word").capitalize() for _ in range(6)) + "." for _ in range(240)]
    table = spark.createDataFrame(list(enumerate(junk + clean)), "doc_id bigint, text string")
    model = quality.fit_quality_model(table)
    assert model.score("#*@~^|" * 500) < quality.THRESHOLD < model.score(clean[0])
    assert model.score(None) == model.score(" \n") == 1.0
    votes = quality.QualityLabellers().votes
    assert FOR in votes("#*@~^|" * 500) and FOR not in votes("\u6587" * 500)


def test_short_junk_is_judged_like_long_junk():
    """Invented texts: the signs of junk count from the first words on."""
    votes = quality.QualityLabellers().votes
    for junk in ("@#$% ^&*~", "BUY NOW CHEAP PILLS", "free free free free"):
        assert FOR in votes(junk) and FOR in votes(" ".join([junk] * 100))
    for clean in ("Yes.", "USA", "See the next page.", "Hello!"):
        assert FOR not in votes(clean)


def test_words_of_ascii_and_other_texts():
    signs = "".join(map(chr, range(128)))
    for text in (None, "", " \n", signs, "One,two_three 4four\x1cFIVE", signs + "é", "ÉTÉ été² “Tést” a\u3000b ½ Σ ΑΣ İ"):
        assert toxicity.words(text) == re.findall(r"[^\W\d_]+", (text or "").lower())


def test_terms_are_looked_up_for_words_that_begin_like_one():
    class Terms(dict):
        asked = 0

        def get(self, *args):
            self.asked += 1
            return super().get(*args)

    terms = Terms({"ab": 1, "badly": 2, "badl-": 4, "badly-": 8, "worstof-": 16})
    values = toxicity.WordValues(terms)
    assert [values[w] for w in ("good", "a", "abc", "bad", "work", "été")] == [0] * 6 and not terms.asked
    assert [values[w] for w in ("ab", "badly", "badlyy", "badl", "worstof", "worstoff")] == [1, 6, 12, 0, 0, 16]
    assert pickle.loads(pickle.dumps(toxicity.WordValues({"badl-": 4})))["badly"] == 4


def test_very_long_texts(spark):
    """Texts of 100,000 repeated lines and hit words take seconds, and lose only these."""
    lines = "\n".join(f"line {i}\n" for i in range(50_000))
    docs = spark.createDataFrame([(1, lines), (2, f"before\n\n{lines}after\n")], "doc_id bigint, text string")
    found = {r.row.doc_id: (r.n_removed, r.cut) for r in line_runs.drop_repeated_lines(docs).collect()}
    assert found == {1: (0, lines), 2: (50_000, "before\n" + "\n" * 50_000 + "after\n")}
    items = spark.createDataFrame([(1, "w1 w2")], "item_id bigint, text string")
    table = spark.createDataFrame([(1, "start, " + "w1 w2 " * 50_000 + "the end.")], "doc_id bigint, text string")
    assert contamination.cut_passages(table, items).first().text == "start,  the end."


def test_label_model_finds_the_better_labeller():
    """Votes drawn from known accuracies: the model ranks the labellers by them."""
    truth = RANDOM.random(4000) < 0.3
    votes = np.stack([np.where(RANDOM.random(4000) < right, truth, ~truth) * 2 for right in (0.95, 0.8, 0.65)], axis=1)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = LabelModel(correlated=False, prior=0.3).fit(patterns, counts)
    assert (np.diff(model.accuracies()) < 0).all()
    assert ((model.posterior(votes) > 0.5) == truth).mean() > 0.9
