"""Counts of the votes that weak labellers give to all rows of a table."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def vote_counts(docs: DataFrame, voters, text: str = "text") -> tuple[np.ndarray, np.ndarray]:
    """Distinct vote patterns over all of ``docs`` and the number of rows with each.

    ``voters.votes(text)`` returns one byte for each voter, so no more patterns reach the driver
    than the voters can form, whatever the table's size.
    """
    shared = docs.sparkSession.sparkContext.broadcast(voters)

    @F.arrow_udf(T.BinaryType())
    def vote(texts: pa.Array) -> pa.Array:
        return pa.array([shared.value.votes(t.as_py()) for t in texts], pa.binary())

    rows = docs.select(vote(docs[text]).alias("votes")).groupBy("votes").count().collect()
    return np.array([list(r.votes) for r in rows], int), np.array([r[1] for r in rows])
