"""Parsing delimited numeric lines into arrays and vectors, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def line_to_array(line: Column | str, sep: str = ",", skip: int = 1) -> Column:
    """Drop the first ``skip`` fields of a delimited line and read the rest as doubles.

    Blanks around a number are allowed; an empty field reads as null.
    """
    raw = F.col(line) if isinstance(line, str) else line
    fields = F.split(raw, _literal_regex(sep), -1)
    rest = F.slice(fields, skip + 1, F.size(fields) - skip)
    return F.transform(rest, lambda f: F.nullif(F.trim(f), F.lit("")).cast("double"))


def numbers_to_array(line: Column | str, sep: str = " ") -> Column:
    """Read every field of a delimited line of numbers as a double."""
    raw = F.col(line) if isinstance(line, str) else line
    return F.transform(F.split(raw, _literal_regex(sep), -1), lambda f: F.trim(f).cast("double"))


def _literal_regex(sep: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)
