"""Digest chains and letter counts over text columns, as native higher-order functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _rounds(n: int | Column) -> Column:
    return F.lit(n) if isinstance(n, int) else n


def md5_append_chain(text: str | Column, rounds: int | Column) -> Column:
    """``rounds`` times: append the hex MD5 of the text so far. Zero rounds keep the text.

    ``array_repeat`` (not ``sequence``, which counts down for 0) drives the fold, so the
    work stays in the JVM; the result grows by 32 characters per round.
    """
    return F.aggregate(F.array_repeat(F.lit(0), _rounds(rounds)), _col(text),
                       lambda acc, _: F.concat(acc, F.md5(acc)))


def md5_iterate(text: str | Column, rounds: int | Column) -> Column:
    """``rounds`` times: replace the text by its hex MD5. Zero rounds keep the text."""
    return F.aggregate(F.array_repeat(F.lit(0), _rounds(rounds)), _col(text),
                       lambda acc, _: F.md5(acc))


def quote_regex(literal: str) -> str:
    """A Java regex matching ``literal`` exactly."""
    return "\\Q" + literal.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def count_occurrences(text: str | Column, needle: str) -> Column:
    """Non-overlapping, case-sensitive occurrences of ``needle``; null text gives null."""
    if not needle:
        raise ValueError("needle must be a non-empty string")
    return F.regexp_count(_col(text), F.lit(quote_regex(needle))).cast("bigint")


def bill_hash(order_id: str | Column, bill: str | Column, needle: str = "A") -> Column:
    """SHA-256 hex for odd ids (id % 2 == 1); otherwise the MD5 append chain with one round
    per occurrence of ``needle``. Negative odd ids have id % 2 == -1 and take the chain."""
    text = _col(bill)
    return F.when(_col(order_id) % 2 == 1, F.sha2(text, 256)).otherwise(
        md5_append_chain(text, count_occurrences(text, needle).cast("int")))
