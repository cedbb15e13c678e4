"""Enrollment: who is enrolled and when.

A record is enrolled when any of its rows carries a global ID (not null,
``''`` or ``'NA'``). Its earliest date is the least interview date over all
its rows. One ``groupBy(record_id)`` computes both, with partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.config import StudyClock
from cohortlens.functions.text import present
from cohortlens.functions.times import iso_date_prefix
from cohortlens.sources.records import detect_id_column

MONTH_NAMES = ("January", "February", "March", "April", "May", "June", "July", "August", "September", "October", "November", "December")
MONTH_ABBREVIATIONS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")

DATE_FIELD = "interview_date"


def enrolled_records(records: DataFrame, id_field: str | None = None, date_field: str = DATE_FIELD) -> DataFrame:
    """Enrolled records with their earliest date: ``record_id, earliest``."""
    id_field = id_field or detect_id_column(records.columns)
    has_id = present(F.col(id_field)) if id_field else F.lit(True)
    d = iso_date_prefix(F.col(date_field)) if date_field in records.columns else F.lit(None).cast("date")
    return (
        records.groupBy("record_id")
        .agg(F.bool_or(F.coalesce(has_id, F.lit(False))).alias("enrolled"), F.min(d).alias("earliest"))
        .filter("enrolled")
        .select("record_id", "earliest")
    )


def month_label(today) -> str:
    """A date's month as English text, e.g. ``June 2026``."""
    return f"{MONTH_NAMES[today.month - 1]} {today.year}"


def enrollment_stats(
    enrolled: DataFrame, clock: StudyClock, id_field: str | None = "guid", date_field: str = DATE_FIELD
) -> DataFrame:
    """One summary row: enrolled, enrolled this week (earliest date on or after
    ``today - 6``, no upper bound), dated records, the date range and the
    fields used."""
    since = clock.days_ago(6)
    agg = enrolled.agg(
        F.count(F.lit(1)).alias("total_enrolled"),
        F.count_if(F.col("earliest") >= F.lit(since)).cast("long").alias("weekly_enrolled"),
        F.count("earliest").alias("valid_dates_count"),
        F.min("earliest").alias("lo"),
        F.max("earliest").alias("hi"),
    )
    return agg.select(
        "total_enrolled",
        "weekly_enrolled",
        F.lit(month_label(clock.today)).alias("current_month"),
        F.lit(id_field).cast("string").alias("guid_field"),
        F.lit(date_field).alias("date_field"),
        "valid_dates_count",
        F.when(
            F.col("lo").isNotNull(),
            F.concat(F.date_format("lo", "yyyy-MM-dd"), F.lit(" to "), F.date_format("hi", "yyyy-MM-dd")),
        )
        .otherwise(F.lit("No valid dates"))
        .alias("date_range"),
    )


def monthly_enrollment(enrolled: DataFrame) -> DataFrame:
    """Enrolled records by the month (``yyyy-MM``) of their earliest date."""
    return (
        enrolled.filter(F.col("earliest").isNotNull())
        .groupBy(F.date_format("earliest", "yyyy-MM").alias("month"))
        .agg(F.count(F.lit(1)).alias("count"))
    )


def enrolled_without_dates(enrolled: DataFrame) -> DataFrame:
    """Enrolled records with no usable date on any row."""
    return enrolled.filter(F.col("earliest").isNull()).select("record_id")
