"""Text helpers: code recodes, names and status wording."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def recode(c: Column, pairs: Iterable[tuple[str, str]], default: str | None) -> Column:
    """Map codes to labels with a ``CASE`` chain; unmatched values get ``default``."""
    expr = None
    for code, label in pairs:
        expr = F.when(c == F.lit(code), F.lit(label)) if expr is None else expr.when(c == F.lit(code), F.lit(label))
    if default is None:
        return expr.otherwise(c)
    return expr.otherwise(F.lit(default))


def first_word(full_name: Column) -> Column:
    """Text before the first white-space character; null or ``''`` give
    ``'Unknown'``; a leading space gives ``''``."""
    head = F.regexp_extract(full_name, r"(?s)^(\S*)", 1)
    return F.when(full_name.isNull() | (full_name == ""), F.lit("Unknown")).otherwise(head)


def present(c: Column) -> Column:
    """True when a value is neither null, ``''`` nor ``'NA'``."""
    return c.isNotNull() & ~c.isin("", "NA")


def signed_int_text(n: Column) -> Column:
    """Whole number with an explicit sign: ``'+0'``, ``'+3'``, ``'-1'``."""
    return F.when(n >= 0, F.concat(F.lit("+"), n.cast("long").cast("string"))).otherwise(n.cast("long").cast("string"))



def matches(c: Column, pattern: str) -> Column:
    """Case-insensitive regex search with '.' spanning line breaks; null never matches."""
    return F.coalesce(c.rlike("(?is)" + pattern), F.lit(False))
