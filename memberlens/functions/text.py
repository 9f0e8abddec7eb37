"""Tokenizers as column expressions.

All of them run as built-in Spark expressions (no Python), so they stay inside whole-stage
code generation and scale with the cluster.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The white-space characters of Java's regex class \s: space, tab, newline,
# vertical tab, form feed, carriage return.
WHITESPACE = "[ \\t\\n\\x0B\\f\\r]"

# A token of three or more letters, each inside the Basic Multilingual Plane.
_BMP_LETTER_TOKEN = "\\A[\\p{L}&&[\\x{0}-\\x{FFFF}]]{3,}\\z"


def _empty_strings() -> Column:
    return F.array().cast("array<string>")


def _split_dropping_trailing(text: Column, sep_regex: str, trailing_regex: str) -> Column:
    """Split like Java's String.split: trailing empty pieces are dropped, but an empty
    string still gives one empty piece and a string of separators gives none."""
    trimmed = F.regexp_replace(text, trailing_regex, "")
    return (
        F.when(text.isNull(), F.lit(None).cast("array<string>"))
        .when((F.length(text) > 0) & (F.length(trimmed) == 0), _empty_strings())
        .otherwise(F.split(trimmed, sep_regex, -1))
    )


def split_words(text: Column | str) -> Column:
    """Lower-case and split on each single space; trailing empty pieces are dropped.

    Punctuation, tabs, newlines and repeats stay inside the pieces. ``'A  b  '`` gives
    ``['a', '', 'b']``, ``''`` gives ``['']``, ``'   '`` gives ``[]`` and null gives null.
    """
    lowered = F.lower(F.col(text) if isinstance(text, str) else text)
    return _split_dropping_trailing(lowered, " ", " +\\z")


def clean_distinct_words(text: Column | str) -> Column:
    """The distinct words of a message after :func:`split_words`, with every character
    outside ASCII a-z and 0-9 deleted; first occurrence order, the empty word included."""
    cleaned = F.transform(split_words(text), lambda w: F.regexp_replace(w, "[^a-z0-9]", ""))
    return F.array_distinct(cleaned)


def whitespace_tokens(text: Column | str) -> Column:
    """Lower-case and split on each white-space character, as the text classifier's
    tokenizer stage does; null text counts as empty text."""
    raw = F.col(text) if isinstance(text, str) else text
    lowered = F.lower(F.coalesce(raw, F.lit("")))
    return _split_dropping_trailing(lowered, WHITESPACE, WHITESPACE + "+\\z")


def letter_tokens(text: Column | str, min_length: int = 3) -> Column:
    """Lower-case tokens of at least ``min_length`` letters of the Basic Multilingual Plane.

    The text is split on each white-space character; a piece holding any other character
    (digit, punctuation, emoji, a letter beyond the plane) is dropped whole. Null text gives
    an empty list.
    """
    raw = F.col(text) if isinstance(text, str) else text
    pattern = _BMP_LETTER_TOKEN.replace("{3,}", "{%d,}" % min_length)
    pieces = F.split(F.lower(raw), WHITESPACE, -1)
    kept = F.filter(pieces, lambda piece: piece.rlike(pattern))
    return F.coalesce(kept, _empty_strings())
