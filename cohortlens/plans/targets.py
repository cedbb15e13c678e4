"""Reports that set enrollment and screening against the monthly plan."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from cohortlens.config import StudyClock
from cohortlens.operators import enrollment, screening
from cohortlens.operators import targets as tg
from cohortlens.plans.context import REPORT_CLOCK, prepare
from cohortlens.sources.records import detect_id_column
from cohortlens.sources.tables import read_table
from cohortlens.sources.targets import scan_targets as _scan_targets


def plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed monthly plan, with its date text kept for exact lookups."""
    prepare(spark)
    return _scan_targets(read_table(spark, data_dir, "enrollment_targets"))


def scan_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly plan with typed months."""
    return plan(spark, data_dir).drop("date_text")


def target_for_month(spark: SparkSession, data_dir: str, clock: StudyClock = REPORT_CLOCK) -> DataFrame:
    """This month's target and weekly share, without fallback."""
    return tg.target_for_month(spark, plan(spark, data_dir), clock)


def target_asof_lookup(
    spark: SparkSession, data_dir: str, first_day: dt.date = dt.date(2024, 12, 1), last_day: dt.date = dt.date(2027, 1, 31)
) -> DataFrame:
    """The as-of plan row for every day of a range."""
    return tg.target_asof_lookup(spark, plan(spark, data_dir), first_day, last_day)


def _enrollment_stats(spark, data_dir, clock):
    records = read_table(spark, data_dir, "record_export")
    id_field = detect_id_column(records.columns)
    return enrollment.enrollment_stats(enrollment.enrolled_records(records, id_field), clock, id_field)


def enrollment_progress(spark: SparkSession, data_dir: str, clock: StudyClock = REPORT_CLOCK) -> DataFrame:
    """Enrollment against the cumulative and weekly targets."""
    p = plan(spark, data_dir)
    return tg.enrollment_progress(spark, _enrollment_stats(spark, data_dir, clock), p, clock)


def monthly_vs_target(spark: SparkSession, data_dir: str, clock: StudyClock = REPORT_CLOCK) -> DataFrame:
    """Plan months up to now with actual enrollments."""
    p = plan(spark, data_dir)
    monthly = enrollment.monthly_enrollment(enrollment.enrolled_records(read_table(spark, data_dir, "record_export")))
    return tg.monthly_vs_target(p, monthly, clock)


def screening_vs_target(spark: SparkSession, data_dir: str, clock: StudyClock = REPORT_CLOCK) -> DataFrame:
    """The weekly funnel against this month's weekly target."""
    p = plan(spark, data_dir)
    stats = screening.weekly_screening_stats(read_table(spark, data_dir, "record_export"), clock)
    return tg.screening_vs_target(stats, p, clock)
