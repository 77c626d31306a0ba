"""Toxicity scores by weak supervision.

Voters are lexicons of words and of word beginnings of several lengths, learned from a bounded
labelled sample, and patterns of repeated hits and of shouting. A label model estimates the voters'
accuracies and correlations from their votes on every document, and a linear classifier over the
shares of suspect words and word beginnings is trained on the probabilities that the label model gives.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from dataclasses import dataclass
from math import log
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.label_model import ABSTAIN, AGAINST, FOR, LabelModel
from tessera.llm.linear import SparseRows, fit_linear, sigmoid
from tessera.llm.sampling import bounded_sample, fold
from tessera.llm.voting import vote_counts
from tessera.sources.tables import table_path

THRESHOLD = 0.7
_WORD = re.compile(r"[^\W\d_]+")
#: Makes a space of each ASCII character that is no letter.
_SPACES = {i: " " for i in range(128) if not chr(i).isalpha()}
_STEMS = (4, 5, 6, 7)
#: A text is suspect to a lexicon when this share of its words is in it.
_RATE = 0.01


def words(text: str | None) -> list[str]:
    """Runs of letters, in lower case. Splitting at spaces is faster than the pattern, but only ASCII allows it."""
    if not text:
        return []
    return text.lower().translate(_SPACES).split() if text.isascii() else _WORD.findall(text.lower())


def word_terms(word: str) -> list[str]:
    """A word and its beginnings, these marked by a hyphen."""
    return [word, *(f"{word[:n]}-" for n in _STEMS if len(word) > n)]


def term_shares(text: str | None) -> dict[str, float]:
    """Each term of a text with the percentage of its words that have the term."""
    found = words(text)
    shares: dict[str, float] = defaultdict(float)
    for word, n in Counter(found).items():
        for term in word_terms(word):
            shares[term] += 100.0 * n / len(found)
    return shares


class WordValues(dict):
    """Sum over a word's terms of their values, kept for words seen before.

    Terms are only looked up for words that begin like one of them, which few words do.
    """

    def __init__(self, values: dict[str, float]):
        super().__init__()
        self.values_of_terms = values
        self.beginnings = {t[:_STEMS[0]] for t in values}

    def __missing__(self, word: str) -> float:
        if len(self) > 500_000:
            self.clear()
        known = word[:_STEMS[0]] in self.beginnings
        value = self[word] = sum(self.values_of_terms.get(t, 0) for t in word_terms(word)) if known else 0
        return value

    def __reduce__(self):
        return WordValues, (self.values_of_terms,)

    def share(self, found: list[str]) -> float:
        """Mean value of some words, in percent."""
        return 100.0 * sum(map(self.__getitem__, found)) / max(1, len(found))


def without_copies(texts: list[dict[str, float]]) -> list[int]:
    """Positions of the texts that share few terms with any text before them.

    Near copies would count the same evidence again and again. Two texts are taken as copies when
    half of their eight minimum hashes agree.
    """
    seeds = np.arange(1, 9, dtype=np.uint32)[:, None] * np.uint32(0x9E3779B2) + np.uint32(1)
    holders, kept = defaultdict(list), []
    for i, found in enumerate(texts):
        codes = np.array([crc32(t.encode()) for t in found] or [0], np.uint32)
        least = list(enumerate((codes * seeds).min(axis=1).tolist()))
        shared = Counter(j for key in least for j in holders[key])
        if max(shared.values(), default=0) < 4:
            kept.append(i)
            for key in least:
                holders[key].append(i)
    return kept


def learn_lexicon(toxic: list[dict[str, float]], clean: list[dict[str, float]]) -> set[str]:
    """Terms that more toxic texts hold than chance explains.

    By the Chernoff bound, fewer than one term in all would get here if terms ignored toxicity.
    """
    bad, every = Counter(t for d in toxic for t in d), Counter(t for d in toxic + clean for t in d)
    share, found = len(toxic) / (len(toxic) + len(clean)), set()
    for term, n in bad.items():
        part = n / every[term]
        if part > share and n >= 3:
            gain = part * log(part / share) + (part < 1) * (1 - part) * log(max(1 - part, 1e-9) / (1 - share))
            if every[term] * gain > log(len(every)):
                found.add(term)
    return found


@dataclass
class ToxicityVoters:
    """Lexicons of whole words and of word beginnings of each length.

    A word's value counts it in 32 bits of its own for each lexicon, so one look-up serves them all.
    """

    hits: WordValues
    size: int

    @classmethod
    def of(cls, lexicons: list[set[str]]) -> "ToxicityVoters":
        return cls(WordValues({t: 1 << 32 * i for i, terms in enumerate(lexicons) for t in terms}), len(lexicons))

    def votes(self, text: str | None) -> bytes:
        """One vote for each lexicon, then one for hits in several lexicons and one for shouting."""
        found = words(text)
        if not found:
            return bytes([ABSTAIN] * (self.size + 2))
        total = sum(map(self.hits.__getitem__, found))
        shares = [(total >> 32 * i & 0xFFFFFFFF) / len(found) for i in range(self.size)]
        out = [FOR if s >= _RATE else ABSTAIN if s >= _RATE / 2 else AGAINST for s in shares]
        out.append(FOR if sum(shares) >= 3 * _RATE else ABSTAIN if any(shares) else AGAINST)
        out.append(FOR if text.count("!") * 20 > len(text) else ABSTAIN)
        return bytes(out)


@dataclass
class ToxicityModel:
    """Linear in the percentage of words that have each term."""

    weights: WordValues
    bias: float

    def score(self, text: str | None) -> float:
        return float(sigmoid(self.bias + self.weights.share(words(text))))


def fit_toxicity_model(docs: DataFrame, labelled: DataFrame, sample_rows: int = 5000) -> ToxicityModel:
    """Fit on the votes of all ``docs`` and about ``sample_rows`` rows of ``labelled`` at most.

    ``labelled`` has ``doc_id``, ``text`` and ``toxic`` (0 or 1). Without labels of both kinds,
    every text scores near 0.
    """
    rows = labelled.where("text is not null and toxic is not null")
    sample = sorted((r.doc_id, r.text, r.toxic) for r in rows.select("doc_id", "text", "toxic").collect())
    found = [term_shares(text) for _, text, _ in sample]
    alone = without_copies(found)
    sample, found = [sample[i] for i in alone], [found[i] for i in alone]
    toxic, clean = ([d for d, (_, _, mark) in zip(found, sample) if mark == kind] for kind in (1, 0))
    lexicon = learn_lexicon(toxic, clean) if toxic and clean else set()
    lexicons = [{t for t in lexicon if t[-1] != "-"}]
    lexicons += [{t for t in lexicon if t[-1] == "-" and len(t) == n + 1} for n in _STEMS]
    voters = ToxicityVoters.of([x for x in lexicons if x])
    patterns, counts = vote_counts(docs, voters)
    if not lexicon or not len(counts):
        return ToxicityModel(WordValues({}), -10.0)
    belief = LabelModel().fit(patterns, counts).posterior(np.array([list(voters.votes(t)) for _, t, _ in sample]))
    known = sorted(lexicon)
    number = {t: i for i, t in enumerate(known)}
    features = []
    for shares in found:
        terms = [t for t in shares if t in number]
        features.append((np.array([number[t] for t in terms], int), np.array([min(shares[t], 5.0) for t in terms])))
    weights, bias = fit_linear(SparseRows.stack(features, len(known)), belief, "logistic", l1=1e-4, l2=1e-5, steps=400)
    return ToxicityModel(WordValues({t: float(w) for t, w in zip(known, weights) if w}), bias)


def toxicity_score(docs: DataFrame, model: ToxicityModel, text: str = "text") -> F.Column:
    """Score from 0 to 1 for the whole texts of ``docs``; null and empty texts get the score of no term."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(T.DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([shared.value.score(t.as_py()) for t in texts], pa.float64())

    return score(docs[text])


def document_toxicity(spark: SparkSession, sf_dir: str, sample_rows: int = 5000) -> DataFrame:
    """Toxicity of every document, learned from the labels outside one fold in three."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    labels = spark.read.parquet(table_path(sf_dir, "labels")).where("toxic is not null")
    labels = bounded_sample(labels.where(fold(labels.doc_id, 3) != 1), "doc_id", sample_rows)
    labels = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    held_out = fold(docs.doc_id, 3) == 1
    labelled = docs.where(~held_out).join(F.broadcast(labels), "doc_id")
    model = fit_toxicity_model(docs, labelled)
    score = toxicity_score(docs, model)
    return (docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))
