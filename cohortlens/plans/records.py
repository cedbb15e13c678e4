"""Reports over the record export: screening, enrollment, demographics, surveys."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from cohortlens.config import StudyClock
from cohortlens.operators import demographics, enrollment, screening, surveys
from cohortlens.plans.context import REPORT_CLOCK, prepare, run_folder
from cohortlens.sources import records as rec
from cohortlens.sources.tables import read_table

STUDY_FIRST_DAY = dt.date(2025, 1, 1)
STUDY_LAST_DAY = dt.date(2026, 6, 30)


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, data_dir, "record_export")


def _dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "data_dictionary")


# ---------------------------------------------------------------- screening


def eligibility_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligibility of every screening row."""
    return screening.eligibility_flag(_records(spark, data_dir))


def eligible_participants(spark: SparkSession, data_dir: str, clock: StudyClock = REPORT_CLOCK) -> DataFrame:
    """Eligible people screened in the last 30 days, for staff to call."""
    return screening.eligible_participants(_records(spark, data_dir), clock)


def weekly_screening_stats(spark: SparkSession, data_dir: str, clock: StudyClock = REPORT_CLOCK) -> DataFrame:
    """Screening funnel of the past week."""
    return screening.weekly_screening_stats(_records(spark, data_dir), clock)


def filter_date_window(
    spark: SparkSession, data_dir: str, start: dt.date = dt.date(2026, 6, 1), end: dt.date = dt.date(2026, 6, 30)
) -> DataFrame:
    """Record rows dated in an inclusive range."""
    return screening.filter_date_window(_records(spark, data_dir), start, end)


def screening_history(
    spark: SparkSession, data_dir: str, first_day: dt.date = STUDY_FIRST_DAY, last_day: dt.date = STUDY_LAST_DAY
) -> DataFrame:
    """The trailing weekly funnel for every study day."""
    return screening.screening_history(spark, _records(spark, data_dir), first_day, last_day)


# ---------------------------------------------------------------- enrollment


def enrolled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrolled records with their earliest date."""
    return enrollment.enrolled_records(_records(spark, data_dir))


def enrollment_stats(spark: SparkSession, data_dir: str, clock: StudyClock = REPORT_CLOCK) -> DataFrame:
    """Enrollment summary row."""
    records = _records(spark, data_dir)
    id_field = rec.detect_id_column(records.columns)
    return enrollment.enrollment_stats(enrollment.enrolled_records(records, id_field), clock, id_field)


def monthly_enrollment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrolled records by month of earliest date."""
    return enrollment.monthly_enrollment(enrolled(spark, data_dir))


def enrolled_without_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrolled records without a usable date."""
    return enrollment.enrolled_without_dates(enrolled(spark, data_dir))


def detect_id_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """The record export's global-ID column."""
    return rec.detect_id_column_frame(spark, _records(spark, data_dir))


# ---------------------------------------------------------------- demographics


def demographic_profile(spark: SparkSession, data_dir: str, clock: StudyClock = REPORT_CLOCK) -> DataFrame:
    """Race, ethnicity, sex and age per screening row."""
    return demographics.demographic_profile(_records(spark, data_dir), clock)


def demographic_summary(spark: SparkSession, data_dir: str, clock: StudyClock = REPORT_CLOCK) -> DataFrame:
    """Total participants and the age summary line."""
    return demographics.demographic_summary(demographic_profile(spark, data_dir, clock))


def category_frequencies(spark: SparkSession, data_dir: str, clock: StudyClock = REPORT_CLOCK) -> DataFrame:
    """Sex, race and ethnicity frequencies."""
    return demographics.category_frequencies(spark, demographic_profile(spark, data_dir, clock))


def age_histogram(spark: SparkSession, data_dir: str, clock: StudyClock = REPORT_CLOCK) -> DataFrame:
    """Participants per age band."""
    return demographics.age_histogram(spark, demographic_profile(spark, data_dir, clock))


def age_summary(spark: SparkSession, data_dir: str, clock: StudyClock = REPORT_CLOCK) -> DataFrame:
    """Age statistics of the screened cohort."""
    return demographics.age_summary(demographic_profile(spark, data_dir, clock))


# ---------------------------------------------------------------- dictionary and surveys


def scan_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The data dictionary's field, form and type columns."""
    prepare(spark)
    return rec.scan_dictionary(_dictionary(spark, data_dir))


def conformed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dictionary field for every export row (not written)."""
    return rec.conform_long(_records(spark, data_dir), _dictionary(spark, data_dir))


def ingest_record_export(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Conform the export to the dictionary and write the long table
    (Parquet, partitioned by event); returns the written table."""
    path = out_path or run_folder(spark, "conformed_records")
    conformed_records(spark, data_dir).write.mode("overwrite").partitionBy("redcap_event_name").parquet(path)
    # The declared schema keeps event names text even when they look numeric.
    schema = "export_pos bigint, record_id string, field_name string, value string, redcap_event_name string"
    return spark.read.schema(schema).parquet(path).select("export_pos", "record_id", "redcap_event_name", "field_name", "value")


def select_records(
    spark: SparkSession,
    data_dir: str,
    forms=("enrollment",),
    events=("week_0_eligibility_arm_1",),
    record_ids=None,
) -> DataFrame:
    """Fields of chosen forms for chosen events and records."""
    return rec.select_records(
        _records(spark, data_dir),
        _dictionary(spark, data_dir),
        forms=list(forms) if forms is not None else None,
        events=list(events) if events is not None else None,
        record_ids=record_ids,
    )


def discover_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survey instruments defined by the dictionary."""
    prepare(spark)
    return surveys.discover_instruments(_dictionary(spark, data_dir))


def unpivot_surveys(spark: SparkSession, data_dir: str, instruments=None, record_ids=None) -> DataFrame:
    """Wide survey columns to one row per export row and instrument; optionally
    only some instruments (``instruments``) and records (``record_ids``)."""
    records = _records(spark, data_dir)
    if record_ids is not None:
        records = records.filter(records.record_id.isin(list(record_ids)))
    names = surveys.intersect_instruments(surveys.instrument_names(_dictionary(spark, data_dir)), instruments)
    return surveys.unpivot_surveys(records, names)


def survey_completions(spark: SparkSession, data_dir: str, instruments=None, record_ids=None) -> DataFrame:
    """Rows where a survey was started or has a completion code."""
    return surveys.survey_completions(unpivot_surveys(spark, data_dir, instruments, record_ids))
