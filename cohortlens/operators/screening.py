"""Screening: eligibility and the screening funnel.

A screening row is a record-export row of the screening event. Its date is
the valid ``yyyy-MM-dd`` that starts ``interview_date``. Eligibility is the
AND of eleven rules and is never null: junk, blank or ``NaN`` scores fail.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT_PROTOCOL, REQUIRED_NO, REQUIRED_YES, StudyClock, StudyProtocol
from cohortlens.functions.numbers import lenient_decimal
from cohortlens.functions.text import first_word
from cohortlens.functions.times import iso_date_prefix
from cohortlens.operators.relational import day_spine


def _code(df: DataFrame, name: str) -> Column:
    return F.col(name) if name in df.columns else F.lit(None).cast("string")


def eligibility(df: DataFrame, protocol: StudyProtocol = DEFAULT_PROTOCOL) -> Column:
    """AND of the screening rules; never null."""
    rules = [_code(df, c) == "1" for c in REQUIRED_YES] + [_code(df, c) == "0" for c in REQUIRED_NO]
    rules.append(lenient_decimal(_code(df, "phq8score")) >= F.lit(protocol.min_phq8))
    expr = rules[0]
    for r in rules[1:]:
        expr = expr & r
    return F.coalesce(expr, F.lit(False))


def interview_date(df: DataFrame) -> Column:
    """The parsed interview date of each row (null when unusable)."""
    return iso_date_prefix(_code(df, "interview_date"))


def dated_between(df: DataFrame, start: dt.date, end: dt.date) -> Column:
    """Interview date in ``[start, end]``.

    A parsed date comes only from text starting ``yyyy-MM-dd``, whose text
    order is date order, so the text range ``[start, end + 1 day)`` is implied
    and is pushed into the Parquet scan ahead of the exact test.
    """
    raw = _code(df, "interview_date")
    after = (end + dt.timedelta(days=1)).isoformat()
    return (raw >= F.lit(start.isoformat())) & (raw < F.lit(after)) & interview_date(df).between(F.lit(start), F.lit(end))


def screening_rows(records: DataFrame, protocol: StudyProtocol = DEFAULT_PROTOCOL) -> DataFrame:
    """Record rows of the screening event."""
    return records.filter(F.col("redcap_event_name") == protocol.screening_event)


def eligibility_flag(records: DataFrame, protocol: StudyProtocol = DEFAULT_PROTOCOL) -> DataFrame:
    """Per screening row, whatever its date: ``export_pos, record_id, eligible``."""
    s = screening_rows(records, protocol)
    return s.select(F.col("export_pos").cast("long").alias("export_pos"), "record_id", eligibility(s, protocol).alias("eligible"))


def filter_date_window(records: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Rows of any event whose interview date is in ``[start, end]``, with the parsed date."""
    return records.filter(dated_between(records, start, end)).select(
        F.col("export_pos").cast("long").alias("export_pos"),
        "record_id",
        "redcap_event_name",
        interview_date(records).alias("interview_date_parsed"),
    )


def eligible_participants(
    records: DataFrame, clock: StudyClock, protocol: StudyProtocol = DEFAULT_PROTOCOL, days: int = 30
) -> DataFrame:
    """Eligible screening rows dated in ``[today - days, today]``, in export
    order and not de-duplicated, with contact details and a record link."""
    s = screening_rows(records, protocol).filter(dated_between(records, clock.days_ago(days), clock.today))
    d = interview_date(s)
    return (
        s.select(
            "export_pos",
            first_word(_code(s, "r01es_name")).alias("first_name"),
            _code(s, "r01es_phonenumber").alias("phone_number"),
            d.alias("interview_date"),
            F.concat(F.lit(protocol.record_link_base), F.col("record_id")).alias("link_to_record_id"),
            eligibility(s, protocol).alias("_eligible"),
        )
        .filter(F.col("_eligible"))
        .select("first_name", "phone_number", "interview_date", "link_to_record_id")
    )


def _funnel_columns(s: DataFrame, protocol: StudyProtocol):
    return s.select(
        interview_date(s).alias("d"),
        eligibility(s, protocol).alias("eligible"),
        (eligibility(s, protocol) & F.coalesce(_code(s, "r01es_hispanic") == "1", F.lit(False))).alias("hispanic"),
    )


def weekly_screening_stats(
    records: DataFrame, clock: StudyClock, protocol: StudyProtocol = DEFAULT_PROTOCOL, days: int = 7
) -> DataFrame:
    """One row over screening rows dated in ``[today - days, today]``:
    ``total_screenings, eligible_count, hispanic_count``; zeros when empty."""
    s = screening_rows(records, protocol).filter(dated_between(records, clock.days_ago(days), clock.today))
    return _funnel_columns(s, protocol).agg(
        F.count(F.lit(1)).alias("total_screenings"),
        F.count_if("eligible").cast("long").alias("eligible_count"),
        F.count_if("hispanic").cast("long").alias("hispanic_count"),
    )


def screening_history(
    spark: SparkSession,
    records: DataFrame,
    first_day: dt.date,
    last_day: dt.date,
    protocol: StudyProtocol = DEFAULT_PROTOCOL,
    days: int = 7,
) -> DataFrame:
    """The trailing funnel recomputed for every day in ``[first_day, last_day]``.

    Rows are first reduced to one count row per interview date (partial
    aggregation), each date's counts are then credited to the ``days + 1``
    report days whose window holds it, and summed per day. Work is linear in
    the rows; there is no range join.
    """
    f = _funnel_columns(screening_rows(records, protocol), protocol).filter(F.col("d").isNotNull())
    per_date = f.groupBy("d").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if("eligible").alias("e"),
        F.count_if("hispanic").alias("h"),
    )
    credited = (
        per_date.select("n", "e", "h", F.explode(F.sequence(F.col("d"), F.date_add(F.col("d"), days))).alias("day"))
        .filter(F.col("day").between(F.lit(first_day), F.lit(last_day)))
        .groupBy("day")
        .agg(F.sum("n").alias("n"), F.sum("e").alias("e"), F.sum("h").alias("h"))
    )
    return day_spine(spark, first_day, last_day).join(credited, "day", "left").select(
        "day",
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("total_screenings"),
        F.coalesce(F.col("e"), F.lit(0)).cast("long").alias("eligible_count"),
        F.coalesce(F.col("h"), F.lit(0)).cast("long").alias("hispanic_count"),
    )
