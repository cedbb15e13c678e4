"""The gameplay app's sheet as typed events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.numbers import lenient_decimal
from cohortlens.functions.times import mdy_time
from cohortlens.sources.tables import require_columns

GAMEPLAY_COLUMNS = ("referral_id", "date_of_event_utc", "event_type", "week_no", "session_no", "turns_completed", "sheet_row")


def normalize_gameplay(raw: DataFrame) -> DataFrame:
    """One typed row per sheet row: ``sheet_row, id, ts, event, week, session, turns``.

    The event time is ``M/d/yyyy H:m:s`` in UTC (other layouts give null);
    week, session and turns are trimmed numbers with ``''``, ``N/A`` and junk
    as null. Nothing is filtered.
    """
    require_columns(raw, GAMEPLAY_COLUMNS, "gameplay sheet")
    return raw.select(
        F.col("sheet_row").cast("long").alias("sheet_row"),
        F.col("referral_id").alias("id"),
        mdy_time(F.col("date_of_event_utc")).alias("ts"),
        F.col("event_type").alias("event"),
        lenient_decimal(F.col("week_no")).alias("week"),
        lenient_decimal(F.col("session_no")).alias("session"),
        lenient_decimal(F.col("turns_completed")).alias("turns"),
    )
