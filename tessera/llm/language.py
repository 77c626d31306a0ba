"""Language identification: the language family first, then the language within it.

Every decision is taken by one-versus-one linear support vector machines over hashed byte
n-grams: a set of them separates the families, and one set per family separates its languages.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.linear import SparseRows, fit_linear, sigmoid
from tessera.llm.sampling import bounded_sample, fold
from tessera.sources.tables import table_path

#: Families of common languages; a language that is missing here is a family of its own.
FAMILIES = {
    "en": "germanic", "de": "germanic", "nl": "germanic", "sv": "germanic", "da": "germanic",
    "fr": "romance", "es": "romance", "it": "romance", "pt": "romance", "ro": "romance",
    "ru": "slavic", "uk": "slavic", "pl": "slavic", "cs": "slavic", "bg": "slavic",
}
WIDTH = 1 << 14
UNDETERMINED = "und"


def ngram_counts(text: str) -> np.ndarray:
    """Counts of the hashed 1- to 4-byte sequences of a text in lower case."""
    data = np.frombuffer(f" {text.lower()} ".encode("utf-8", "replace"), np.uint8).astype(np.uint32)
    gram, hashes = data, [data]
    for n in range(1, 4):
        gram = gram[:-1] * np.uint32(0x01000193) + data[n:]
        hashes.append((gram * np.uint32(0x9E3779B1)) >> np.uint32(18))
    return np.bincount(np.concatenate(hashes), minlength=WIDTH)


def scaled(counts: np.ndarray) -> np.ndarray:
    """Square roots of the counts, scaled to length 1."""
    return np.sqrt(counts) / np.sqrt(counts.sum())


@dataclass
class LanguageModel:
    """Weights and bias of each pair of classes; ``languages`` maps each language to its family."""

    languages: dict[str, str]
    pairs: list[tuple[str, str]] = field(default_factory=list)
    weights: np.ndarray | None = None
    bias: np.ndarray | None = None

    def _vote(self, classes: list[str], margins: dict[tuple[str, str], float]) -> tuple[str, float]:
        """The class that wins most pairs, ties by margin, and its narrowest margin."""
        if len(classes) == 1:
            return classes[0], 10.0
        wins, total, least = Counter(), Counter(), dict.fromkeys(classes, 10.0)
        for a, b in combinations(classes, 2):
            m = margins[a, b]
            wins[a if m >= 0 else b] += 1
            total[a] += m
            total[b] -= m
            least[a], least[b] = min(least[a], m), min(least[b], -m)
        best = max(classes, key=lambda c: (wins[c], total[c]))
        return best, least[best]

    def predict(self, text: str | None) -> tuple[str, float]:
        if not text or not any(map(str.isalpha, text)) or not self.languages:
            return UNDETERMINED, 0.0
        margins = {}
        if self.pairs:
            values = scaled(ngram_counts(text)) @ self.weights + self.bias
            margins = dict(zip(self.pairs, values.tolist()))
        family, sure = self._vote(sorted({f"family:{f}" for f in self.languages.values()}), margins)
        members = sorted(x for x, f in self.languages.items() if f"family:{f}" == family)
        language, surer = self._vote(members, margins)
        return language, float(sigmoid(3.0 * min(sure, surer)))


def fit_language_model(rows: DataFrame, per_language: int = 300,
                       families: dict[str, str] = FAMILIES) -> LanguageModel:
    """Fit on up to about ``per_language`` labelled rows (``doc_id``, ``text``, ``lang``) of each language."""
    labelled = rows.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    sample = bounded_sample(labelled, "doc_id", per_language, by="lang").collect()
    sample = [r for r in sample if any(map(str.isalpha, r.text))]
    languages = {x: families.get(x, x) for x in sorted({r.lang for r in sample})}
    model = LanguageModel(languages)
    groups = [{x: f"family:{f}" for x, f in languages.items()}]
    groups += [{x: x for x, f in languages.items() if f == family} for family in sorted(set(languages.values()))]
    features = []
    for r in sample:
        x = scaled(ngram_counts(r.text))
        at = np.flatnonzero(x)
        features.append((at, x[at]))
    fitted = []
    for group in groups:
        for a, b in combinations(sorted(set(group.values())), 2):
            chosen = [i for i, r in enumerate(sample) if group.get(r.lang) in (a, b)]
            side = np.array([1.0 if group[sample[i].lang] == a else -1.0 for i in chosen])
            balance = np.where(side > 0, 1 / (side > 0).sum(), 1 / (side < 0).sum())
            fitted.append(fit_linear(SparseRows.stack([features[i] for i in chosen], WIDTH), side,
                                     "hinge", l2=1e-4, importance=balance, steps=80))
            model.pairs.append((a, b))
    if fitted:
        model.weights = np.stack([w for w, _ in fitted], axis=1)
        model.bias = np.array([b for _, b in fitted])
    return model


def identify_language(docs: DataFrame, model: LanguageModel, text: str = "text") -> F.Column:
    """Column of structs (``lang_pred``, ``score``) for the whole texts of ``docs``.

    Texts that are null, empty or without letters are ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = pa.struct([("lang_pred", pa.string()), ("score", pa.float64())])

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        found = [shared.value.predict(t.as_py()) for t in texts]
        return pa.array([{"lang_pred": a, "score": b} for a, b in found], kind)

    return predict(docs[text])


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, learned from the documents outside one fold in four."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    held_out = fold(docs.doc_id, 4) == 2
    model = fit_language_model(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"),
                       identify_language(docs, model).alias("p")).select("doc_id", "held_out", "p.*")
