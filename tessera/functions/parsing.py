"""Strict reading of numbers and times from text columns.

ANSI casts raise on bad text and lenient casts accept too much ('3.7' as an integer,
padded dates), so each reader validates the text with a pattern first and only then
converts it with a ``try_`` function.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters ignored around numbers: space, tab, line feed, vertical tab, form feed and
# carriage return.
_EDGE_SPACE = " \t\n\x0b\x0c\r"
_INTEGER = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_edges(c: str | Column) -> Column:
    return F.btrim(_col(c), F.lit(_EDGE_SPACE))


def read_integer(c: str | Column) -> Column:
    """Text to bigint: optional sign and decimal digits, surrounding white space ignored.

    Anything else (empty text, 'n/a', '3.0', out of the 64-bit range) gives null.
    """
    text = strip_edges(c)
    return F.when(text.rlike(_INTEGER), text.try_cast("bigint"))


def read_double(c: str | Column) -> Column:
    """Text to double: a decimal number (sign, digits, fraction, exponent) or 'NaN'.

    Surrounding white space is ignored; other text, such as ' ' or 'unknown', gives null.
    """
    text = strip_edges(c)
    return (F.when(text == "NaN", F.lit(float("nan")))
            .when(text.rlike(_DECIMAL), text.try_cast("double")))


def is_missing(c: str | Column, floating: bool) -> Column:
    """Null, or NaN for floating-point columns (``isnan`` raises on text under ANSI)."""
    col = _col(c)
    return (col.isNull() | F.isnan(col)) if floating else col.isNull()


# Pickup times: month/day/year with a 24-hour clock, or ISO with up to 6 fraction digits.
_MDY = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2}):(\d{2})\z"
_ISO = r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2}(\.\d{1,6})?)\z"


def parse_event_time(c: str | Column) -> Column:
    """Parse 'M/d/yyyy H:mm:ss' or ISO 'yyyy-MM-ddTHH:mm:ss[.ffffff]' as a UTC instant.

    The fields are extracted by pattern and assembled with ``try_make_timestamp`` in
    UTC, so the result does not depend on the session time zone. Impossible dates or
    times and any other text give null.
    """
    s = _col(c)

    def part(pattern: str, idx: int) -> Column:
        return F.regexp_extract(s, pattern, idx)

    def build(pattern: str, y: int, mo: int, d: int, h: int, mi: int, sec: int) -> Column:
        seconds = part(pattern, sec).try_cast("decimal(16,6)")
        return F.when(seconds < 60, F.try_make_timestamp(
            part(pattern, y).cast("int"), part(pattern, mo).cast("int"),
            part(pattern, d).cast("int"), part(pattern, h).cast("int"),
            part(pattern, mi).cast("int"), seconds, F.lit("UTC")))

    return (F.when(s.rlike(_MDY), build(_MDY, 3, 1, 2, 4, 5, 6))
            .when(s.rlike(_ISO), build(_ISO, 1, 2, 3, 4, 5, 6)))
