"""Compliance reports of both study arms, read from a folder of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.config import DEFAULT_PROTOCOL, StudyClock, StudyProtocol
from cohortlens.operators import arms, gamified, preview, traditional
from cohortlens.plans.context import REPORT_CLOCK, prepare
from cohortlens.sources.gameplay import normalize_gameplay
from cohortlens.sources.portal import ingest_portal_sessions
from cohortlens.sources.tables import read_table


def gameplay_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed gameplay sheet events."""
    prepare(spark)
    return normalize_gameplay(read_table(spark, data_dir, "gameplay_log"))


def _gameplay(spark, data_dir, protocol):
    return gamified.gameplay_rows(gameplay_events(spark, data_dir), protocol)


def completed_sessions(spark: SparkSession, data_dir: str, protocol: StudyProtocol = DEFAULT_PROTOCOL) -> DataFrame:
    """Full games (exactly 180 turns) of real participants."""
    return gamified.completed_sessions(_gameplay(spark, data_dir, protocol), protocol)


def short_sessions(spark: SparkSession, data_dir: str, protocol: StudyProtocol = DEFAULT_PROTOCOL) -> DataFrame:
    """Games one or two turns short of a full game, of any age."""
    return gamified.short_sessions(_gameplay(spark, data_dir, protocol), protocol)


def first_anchor_row(spark: SparkSession, data_dir: str, protocol: StudyProtocol = DEFAULT_PROTOCOL) -> DataFrame:
    """Each gamified participant's study start."""
    return gamified.first_anchor_row(_gameplay(spark, data_dir, protocol), protocol)


def week_grid(spark: SparkSession, data_dir: str, protocol: StudyProtocol = DEFAULT_PROTOCOL) -> DataFrame:
    """Four study weeks per anchored participant."""
    return gamified.week_grid(gamified.first_anchor_row(_gameplay(spark, data_dir, protocol), protocol), protocol)


def max_session_per_week(spark: SparkSession, data_dir: str, protocol: StudyProtocol = DEFAULT_PROTOCOL) -> DataFrame:
    """Highest completed session per participant and reported week."""
    return gamified.max_session_per_week(_gameplay(spark, data_dir, protocol), protocol)


def compliance_report(
    spark: SparkSession, data_dir: str, clock: StudyClock = REPORT_CLOCK, protocol: StudyProtocol = DEFAULT_PROTOCOL
) -> gamified.ComplianceReport:
    """The gamified compliance run: active participant-weeks and short games."""
    return gamified.weekly_compliance(_gameplay(spark, data_dir, protocol), clock, protocol)


def weekly_compliance(spark: SparkSession, data_dir: str, clock: StudyClock = REPORT_CLOCK) -> DataFrame:
    """Gamified participant-weeks in the active window (short games are in
    :func:`compliance_report`)."""
    return compliance_report(spark, data_dir, clock).weeks


def late_weeks(spark: SparkSession, data_dir: str, clock: StudyClock = REPORT_CLOCK) -> DataFrame:
    """Participant-weeks that are behind."""
    return gamified.late_weeks(weekly_compliance(spark, data_dir, clock))


def participant_summary(spark: SparkSession, data_dir: str, clock: StudyClock = REPORT_CLOCK) -> DataFrame:
    """Gamified roll-up per participant."""
    return gamified.participant_summary(weekly_compliance(spark, data_dir, clock))


def gamified_status(spark: SparkSession, data_dir: str, clock: StudyClock = REPORT_CLOCK) -> DataFrame:
    """Gamified dashboard card: expected sessions and a status line."""
    return gamified.gamified_status(participant_summary(spark, data_dir, clock))


def behind_participants(
    spark: SparkSession, data_dir: str, clock: StudyClock = REPORT_CLOCK, min_sessions_behind: float = 1
) -> DataFrame:
    """Gamified participants at least ``min_sessions_behind`` sessions behind."""
    return gamified.behind_participants(participant_summary(spark, data_dir, clock), min_sessions_behind)


def compliance_counters(spark: SparkSession, data_dir: str, clock: StudyClock = REPORT_CLOCK) -> DataFrame:
    """Headline counts of the gamified compliance run."""
    return gamified.compliance_counters(_gameplay(spark, data_dir, DEFAULT_PROTOCOL), clock)


def typed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The traditional arm's typed session export."""
    prepare(spark)
    return ingest_portal_sessions(read_table(spark, data_dir, "portal_sessions"))


def session_compliance(spark: SparkSession, data_dir: str, clock: StudyClock = REPORT_CLOCK) -> DataFrame:
    """Traditional arm: who is behind on their portal sessions."""
    return traditional.session_compliance(typed_sessions(spark, data_dir), clock)


def behind_all_arms(spark: SparkSession, data_dir: str, clock: StudyClock = REPORT_CLOCK) -> DataFrame:
    """Participants behind in either arm, each judged by its own arm's rules."""
    return arms.behind_all_arms(gamified_status(spark, data_dir, clock), session_compliance(spark, data_dir, clock))


def exclude_test_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity rows of real participants from both arms."""
    prepare(spark)
    return arms.exclude_test_accounts(read_table(spark, data_dir, "gameplay_log"), read_table(spark, data_dir, "portal_sessions"))


def preview_table(spark: SparkSession, data_dir: str, n: int = 6) -> DataFrame:
    """The first ``n`` gameplay sheet rows and the sheet's dimensions."""
    prepare(spark)
    return preview.preview_table(read_table(spark, data_dir, "gameplay_log"), "sheet_row", n)
