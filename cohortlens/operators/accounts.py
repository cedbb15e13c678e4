"""Removing staff, demo and test accounts before any compliance figure."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def gamified_account_ok(id_col: Column, exclude_ids: Sequence[str], substring: str) -> Column:
    """Not on the deny list and free of ``substring`` in any case; null IDs stay."""
    bad = id_col.isin(list(exclude_ids)) | F.lower(id_col).contains(substring.lower())
    return ~F.coalesce(bad, F.lit(False))


def traditional_account_ok(id_col: Column, pattern: str) -> Column:
    """Not matching the caller's regex in any case; null IDs stay."""
    return ~F.coalesce(id_col.rlike("(?i)" + pattern), F.lit(False))

