"""Audit-log reports: tags, anchors, milestones and the follow-ups due."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.config import DEFAULT_PROTOCOL, StudyClock
from cohortlens.operators import followups as fu
from cohortlens.operators.sketches import merge_daily_sketches, trailing_weeks
from cohortlens.plans.context import REPORT_CLOCK, prepare, run_folder
from cohortlens.sources import audit
from cohortlens.sources.tables import read_table


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, data_dir, "audit_log")


def _window_tagged(spark, data_dir, clock):
    logged = audit.with_log_time(_raw(spark, data_dir))
    window = logged.filter(audit.in_log_window(clock, DEFAULT_PROTOCOL.audit_lookback_days))
    return fu.tag_log_events(window)


def scan_audit_log(spark: SparkSession, data_dir: str, clock: StudyClock = REPORT_CLOCK) -> DataFrame:
    """Audit-log rows of the look-back window."""
    return audit.scan_audit_log(_raw(spark, data_dir), clock, DEFAULT_PROTOCOL.audit_lookback_days)


def tag_log_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow-up tags of every log entry with a record."""
    return fu.tag_log_events(audit.with_log_time(_raw(spark, data_dir)))


def latest_anchor_event(spark: SparkSession, data_dir: str, clock: StudyClock = REPORT_CLOCK) -> DataFrame:
    """Each record's latest week-4 in-person visit in the window."""
    return fu.latest_anchor_event(fu.record_flags(_window_tagged(spark, data_dir, clock)))


def expand_milestones(spark: SparkSession, data_dir: str, clock: StudyClock = REPORT_CLOCK) -> DataFrame:
    """Three follow-up milestones per anchored record."""
    return fu.expand_milestones(latest_anchor_event(spark, data_dir, clock))


def upcoming_followups(spark: SparkSession, data_dir: str, clock: StudyClock = REPORT_CLOCK) -> DataFrame:
    """Follow-up milestones due within two weeks either side of today."""
    flags = fu.record_flags(_window_tagged(spark, data_dir, clock))
    return fu.upcoming_followups(flags, clock, DEFAULT_PROTOCOL.followup_days_ahead)


def followup_card(spark: SparkSession, data_dir: str, clock: StudyClock = REPORT_CLOCK) -> DataFrame:
    """Dashboard wording of the upcoming follow-ups."""
    return fu.followup_card(upcoming_followups(spark, data_dir, clock))


def distinct_flagged_records(spark: SparkSession, data_dir: str, clock: StudyClock = REPORT_CLOCK) -> DataFrame:
    """Distinct records per follow-up tag in the window."""
    return fu.distinct_flagged_records(spark, _window_tagged(spark, data_dir, clock))


def approx_distinct_flagged_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct records per tag and month over the whole log."""
    return fu.approx_distinct_flagged_records(tag_log_events(spark, data_dir))


def flagged_records_four_weeks(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Estimated distinct records per tag in the four weeks up to each Sunday, from a table of
    daily sketches (a new one unless ``table_path`` names one) that the landed log is merged into."""
    path = table_path or f"{run_folder(spark, 'flagged_records')}/sketches"
    return trailing_weeks(merge_daily_sketches(spark, tag_log_events(spark, data_dir), path))
