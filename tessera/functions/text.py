"""Tokenizers and text normalizers as array-valued column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as Python's str.split() sees it: U+0009-U+000D, U+001C-U+001F,
# U+0020, U+0085, U+00A0, U+1680, U+2000-U+200A, U+2028, U+2029, U+202F, U+205F, U+3000.
WHITESPACE_CLASS = (r"\t-\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
                    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}")
NON_SPACE_RUN = "[^" + WHITESPACE_CLASS + "]+"
EDGE_WHITESPACE = "^[" + WHITESPACE_CLASS + "]+|[" + WHITESPACE_CLASS + "]+$"

# A word: a maximal run of Unicode letters, numbers, '_' and the ASCII apostrophe.
WORD_RUN = r"[\p{L}\p{N}_']+"
LETTER_RUN = r"\p{L}+"

# English stop words removed by a search index's default stop analyzer.
ENGLISH_STOP_WORDS = [
    "a", "an", "and", "are", "as", "at", "be", "but", "by", "for", "if", "in", "into",
    "is", "it", "no", "not", "of", "on", "or", "such", "that", "the", "their", "then",
    "there", "these", "they", "this", "to", "was", "will", "with",
]


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_on_space(c: str | Column) -> Column:
    """Pieces between single U+0020 characters; empty pieces are kept."""
    return F.split(_col(c), " ", -1)


def split_on_whitespace(c: str | Column) -> Column:
    """Maximal runs of non-white-space characters; never an empty token."""
    return F.regexp_extract_all(_col(c), F.lit(NON_SPACE_RUN), 0)


def word_tokens(c: str | Column) -> Column:
    """Maximal runs of letters, digits, '_' and apostrophes."""
    return F.regexp_extract_all(_col(c), F.lit(WORD_RUN), 0)


def code_points(c: str | Column) -> Column:
    """One element per Unicode code point."""
    return F.regexp_extract_all(_col(c), F.lit("(?s)."), 0)


def strip_whitespace(c: str | Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(_col(c), EDGE_WHITESPACE, "")


def simple_lower(c: str | Column) -> Column:
    """Lower-case letter by letter (simple case mapping).

    ``lower`` applies the full mapping, which turns 'İ' into two characters and a final
    'Σ' into 'ς'; mapping those two first gives the one-to-one result.
    """
    return F.lower(F.translate(_col(c), "İΣ", "iσ"))


def content_words(c: str | Column, stop_words: list[str] | None = None) -> Column:
    """Letter-run tokens, lower-cased, stop words dropped, as an array."""
    words = F.array(*[F.lit(w) for w in (stop_words or ENGLISH_STOP_WORDS)])
    tokens = F.transform(F.regexp_extract_all(_col(c), F.lit(LETTER_RUN), 0), simple_lower)
    return F.filter(tokens, lambda t: ~F.array_contains(words, t))


def without_stop_words(c: str | Column, stop_words: list[str] | None = None) -> Column:
    """The ``content_words`` joined by single spaces."""
    return F.array_join(content_words(c, stop_words), " ")


def python_tuple_text(word: str | Column, n: str | Column) -> Column:
    """The text Python prints for the tuple (word, n) when the word holds only letters,
    digits, '_' and apostrophes: single quotes, or double quotes around an apostrophe."""
    w = _col(word)
    quote = F.when(F.instr(w, "'") > 0, F.lit('"')).otherwise(F.lit("'"))
    return F.concat(F.lit("("), quote, w, quote, F.lit(", "), _col(n).cast("string"),
                    F.lit(")"))


def extract_fields(c: str | Column, fields: dict[str, str], sep: str = ",", drop: str = "\"}") -> dict[str, Column]:
    """Pick fields of delimited 'key: value' text by position.

    The text is split at ``sep``; the i-th piece feeds the i-th of ``fields``, which maps names to the
    separator of key and value. The value ends at the next such separator; the characters in ``drop``
    are removed and surrounding white space is trimmed. A missing piece or separator gives null. This
    reads loosely structured records, not JSON: a separator inside a value splits it.
    """
    pieces = F.split(_col(c), _quote(sep), -1)
    return {name: strip_whitespace(F.translate(F.get(F.split(F.get(pieces, i), _quote(mark), -1), 1), drop, ""))
            for i, (name, mark) in enumerate(fields.items())}


def _quote(literal: str) -> str:
    """A Java regex matching ``literal`` exactly."""
    return "\\Q" + literal.replace("\\E", "\\E\\\\E\\Q") + "\\E"
