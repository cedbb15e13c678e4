"""Calendar API pages: one fetched page of events per row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.sources.tables import require_columns

# The study's schedule reads these calendars, in this order.
SCHEDULE_CALENDARS = (
    "c_4be1d07a9f@group.calendar.example.org",
    "c_91f3aa02ce@group.calendar.example.org",
)


def scan_calendar_list(raw: DataFrame) -> DataFrame:
    """Available calendars: ``id, summary, kind``."""
    require_columns(raw, ("id", "summary", "kind"), "calendar list")
    return raw.select("id", "summary", "kind")


def union_calendars(pages: DataFrame, calendar_ids: Sequence[str] = SCHEDULE_CALENDARS, keep_attendees: bool = False) -> DataFrame:
    """Events of the chosen calendars stacked in argument order, repeats kept.

    One row per item of every page of those calendars: ``source_pos``
    (1-based position of the calendar in ``calendar_ids``), ``calendar_id``,
    ``fetch_id``, ``item_pos`` (0-based) and the event's flat fields. Source
    order is ``source_pos, fetch_id, item_pos``. All calendars are read in
    one scan; a calendar without pages adds nothing.
    """
    require_columns(pages, ("fetch_id", "calendar_id", "items"), "calendar pages")
    ids = list(dict.fromkeys(calendar_ids))
    pos = F.array_position(F.array(*[F.lit(c) for c in ids]), F.col("calendar_id")).cast("int")
    exploded = pages.filter(F.col("calendar_id").isin(ids)).select(
        pos.alias("source_pos"),
        "calendar_id",
        F.col("fetch_id").cast("long").alias("fetch_id"),
        F.posexplode("items").alias("item_pos", "item"),
    )
    cols = [
        "source_pos",
        "calendar_id",
        "fetch_id",
        F.col("item_pos").cast("int").alias("item_pos"),
        F.col("item.id").alias("id"),
        F.col("item.status").alias("status"),
        F.col("item.summary").alias("summary"),
        F.col("item.description").alias("description"),
        F.col("item.start.dateTime").alias("start_date_time"),
        F.col("item.start.date").alias("start_date"),
    ]
    if keep_attendees:
        cols.append(F.col("item.attendees").alias("attendees"))
    return exploded.select(*cols)
