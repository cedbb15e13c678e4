"""Recent form responses: did participants report issues lately?"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.config import StudyClock
from cohortlens.functions.times import mdy_time
from cohortlens.sources.sheets import RESPONSE_COLUMNS, grid_rows


def _cutoff_micros(clock: StudyClock, days_back: int) -> int:
    cut = clock.as_of_utc - dt.timedelta(days=days_back)
    return int(cut.timestamp()) * 1_000_000


def _column_index(timestamp_col: int | str, header: Column) -> Column:
    """1-based index of the timestamp column, by position or by its name in the
    document's own header (spaces and underscores are alike); 0 if it has none."""
    if isinstance(timestamp_col, int):
        if timestamp_col < 1:
            raise ValueError(f"timestamp column index out of range: {timestamp_col}")
        return F.when(F.size(header) >= timestamp_col, F.lit(timestamp_col)).otherwise(F.lit(0))
    names = F.transform(header, lambda c: F.replace(c, F.lit(" "), F.lit("_")))
    return F.coalesce(F.array_position(names, timestamp_col.replace(" ", "_")).cast("int"), F.lit(0))


def _is_recent(cell: Column, cutoff: int) -> Column:
    return F.coalesce(F.unix_micros(mdy_time(cell)) >= F.lit(cutoff), F.lit(False))


def recent_responses(
    grids: DataFrame, clock: StudyClock, days_back: int = 14, timestamp_col: int | str = 1, tab: str = "Form Responses 1"
) -> DataFrame:
    """Per document of ``tab``: data rows, rows at or after ``as_of - days_back``,
    whether there are any, and the cutoff date.

    Counted inside each document's array, so no rows are exploded or shuffled.
    """
    idx = _column_index(timestamp_col, F.col("values")[0])
    cutoff = _cutoff_micros(clock, days_back)
    docs = grids.filter(F.col("tab_name") == tab)
    data = F.slice(F.coalesce(F.col("values"), F.array()), 2, F.greatest(F.size(F.coalesce(F.col("values"), F.array())) - 1, F.lit(1)))
    recent = F.size(
        F.filter(data, lambda r: F.when(idx > 0, _is_recent(F.try_element_at(r, idx), cutoff)).otherwise(F.lit(False)))
    )
    return docs.select(
        F.col("fetch_id").cast("long").alias("fetch_id"),
        F.size(data).cast("long").alias("total_rows"),
        recent.cast("long").alias("recent_count"),
        (recent > 0).alias("has_recent"),
        F.lit((clock.as_of_utc - dt.timedelta(days=days_back)).date()).alias("cutoff_date"),
    )


def recent_response_rows(
    grids: DataFrame, clock: StudyClock, days_back: int = 14, timestamp_col: int | str = 1, tab: str = "Form Responses 1"
) -> DataFrame:
    """The recent data rows themselves, with ``ts`` parsed from the timestamp column."""
    idx = _column_index(timestamp_col, F.col("_header"))
    cutoff = _cutoff_micros(clock, days_back)
    rows = grid_rows(grids.filter(F.col("tab_name") == tab), RESPONSE_COLUMNS, raw_cell=idx)
    return (
        rows.withColumn("ts", mdy_time(F.col("_raw_cell")))
        .filter(F.coalesce(F.unix_micros("ts") >= F.lit(cutoff), F.lit(False)))
        .drop("_raw_cell")
    )
