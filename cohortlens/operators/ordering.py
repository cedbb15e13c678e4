"""Report orderings, with explicit tie-breaks (Spark's sort is not stable)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sort_most_behind(df: DataFrame, behind_col: str = "sessions_behind") -> DataFrame:
    """Most behind first, ties by ID."""
    return df.orderBy(F.desc(behind_col), F.asc("id"))


def sort_most_urgent(df: DataFrame) -> DataFrame:
    """Most overdue first, ties by record, then milestone."""
    return df.orderBy("days_until_due", "record_id", "follow_up_type")


def sort_months_newest_first(df: DataFrame, month_col: str = "month") -> DataFrame:
    """Months newest first."""
    return df.orderBy(F.desc(month_col))


def sort_appointments(df: DataFrame) -> DataFrame:
    """Soonest first, ties in calendar source order."""
    return df.orderBy("SortDate", "fetch_id", "item_pos")


def sort_by_frequency(df: DataFrame, tie_col: str = "Category") -> DataFrame:
    """Most frequent first, ties alphabetical."""
    return df.orderBy(F.desc("Count"), F.asc(tie_col))
