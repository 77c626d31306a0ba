"""Text quality from overlapping heuristic labellers.

Labellers look at repetition, symbols, capitals, separators, word lengths and sentence ends; none
reads a language. Expectation-maximisation over their votes on every document estimates how
accurate each is, and a linear scorer over hashed patterns of character classes is trained on the
resulting probabilities of junk.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.label_model import ABSTAIN, AGAINST, FOR, LabelModel
from tessera.llm.linear import SparseRows, fit_linear, sigmoid
from tessera.llm.sampling import bounded_sample
from tessera.llm.voting import vote_counts
from tessera.sources.tables import table_path

#: Documents with a score below this are rejected.
THRESHOLD = 0.3
WIDTH = 1 << 13
#: Classes in a hashed sequence.
GRAM = 4
#: Sequences and words of no kind that every text is given on top, so that a few characters are weak evidence.
PRIOR = 4
_CLASSES = np.full(256, 1, np.uint16)  # other characters count as lower-case letters
_CLASSES[list(b" \t\r")] = 0
_CLASSES[list(b"\n")] = 2
_CLASSES[ord("A"):ord("Z") + 1] = 3
_CLASSES[ord("0"):ord("9") + 1] = 4
_CLASSES[list(b".,;:?'\"()-")] = 5
_CLASSES[list(b"!#$%&*+/<=>@[\\]^_`{|}~")] = 6


def shape_features(text: str) -> np.ndarray:
    """Shares of the sequences of character classes, hashed, and of words that repeat the last one."""
    classes = _CLASSES[np.frombuffer(text.encode("utf-8", "replace"), np.uint8)]
    grams = np.zeros(max(0, len(classes) - GRAM + 1), np.uint32)
    for k in range(GRAM):
        grams = grams * np.uint32(7) + classes[k:k + len(grams)]
    slots = grams * np.uint32(0x9E3779B1) >> np.uint32(32 - WIDTH.bit_length() + 1)
    x = np.bincount(slots, minlength=WIDTH + 1) / (len(grams) + PRIOR)
    x[WIDTH] = repeated_share(text.split())
    return np.sqrt(x)


def repeated_share(words: list[str]) -> float:
    return sum(map(str.__eq__, words, words[1:])) / (len(words) + PRIOR)


class QualityLabellers:
    """Seven labellers that vote for junk where their own sign of it is strong, and one that votes
    against it where all signs are weak. Texts of any length are judged alike."""

    #: Values up to which a sign is weak, and from which it is strong.
    LIMITS = np.array([[0.02, 0.01, 0.1, 0.02, 1.0, 3.0, 0.05], [0.2, 0.08, 0.4, 0.2, 2.0, 8.0, 0.3]])

    @staticmethod
    def signs(text: str, words: list[str]) -> list[float]:
        """Repeated words, symbols, capitals, lone marks, few distinct words, odd word lengths, shouting.

        Scripts without spaces have no odd word lengths: beyond ASCII, seven characters a word count at most.
        """
        n = len(words) + PRIOR
        counts = np.bincount(_CLASSES[np.frombuffer(text.encode("utf-8", "replace"), np.uint8)], minlength=7)
        wide = 0 if text.isascii() else len(text) - len(text.encode("ascii", "ignore"))
        length = len(text) - wide + min(wide, 7 * len(words))
        return [repeated_share(words), counts[6] / (5 * PRIOR + counts[1] + counts[3]), sum(map(str.isupper, words)) / n,
                sum(len(w) == 1 and not w.isalnum() for w in words) / n, len(words) / len(set(words)) / (4.0 + n / 250),
                abs(length - 7.0 * len(words)) / n, text.count("!") / n]

    def votes(self, text: str | None) -> bytes:
        words = text.split() if text else []
        if not words:
            return bytes([ABSTAIN] * 8)
        signs = np.array(self.signs(text, words))
        return bytes([*np.where(signs >= self.LIMITS[1], FOR, ABSTAIN),
                      AGAINST if (signs <= self.LIMITS[0]).all() else ABSTAIN])


@dataclass
class QualityModel:
    weights: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        """Probability that a text is clean; null and blank texts get 1."""
        if not text or text.isspace():
            return 1.0
        return float(1.0 - sigmoid(shape_features(text) @ self.weights + self.bias))


def fit_quality_model(docs: DataFrame, sample_rows: int = 3000) -> QualityModel:
    """Fit the labellers' accuracies on all ``docs`` (``doc_id``, ``text``) and the scorer on about
    ``sample_rows`` of them at most. Without any text to judge, every text counts as clean."""
    labellers = QualityLabellers()
    patterns, counts = vote_counts(docs, labellers)
    sample = bounded_sample(docs.where("text is not null"), "doc_id", sample_rows).select("text").collect()
    texts = sorted(r.text for r in sample if r.text and not r.text.isspace())
    if not texts:
        return QualityModel(np.zeros(WIDTH + 1), -10.0)
    labels = LabelModel(correlated=False).fit(patterns, counts)
    belief = labels.posterior(np.array([list(labellers.votes(t)) for t in texts]))
    features = []
    for text in texts:
        x = shape_features(text)
        at = np.flatnonzero(x)
        features.append((at, x[at]))
    return QualityModel(*fit_linear(SparseRows.stack(features, WIDTH + 1), belief, "logistic", l2=1e-5, steps=300))


def quality_score(docs: DataFrame, model: QualityModel, text: str = "text") -> F.Column:
    """Score from 0 (junk) to 1 (clean) for the whole texts of ``docs``; see ``QualityModel.score``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(T.DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([shared.value.score(t.as_py()) for t in texts], pa.float64())

    return score(docs[text])


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document: ``doc_id``, ``score`` and whether it is ``kept``."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    return (docs.select("doc_id", quality_score(docs, fit_quality_model(docs)).alias("score"))
            .withColumn("kept", F.col("score") >= THRESHOLD))
