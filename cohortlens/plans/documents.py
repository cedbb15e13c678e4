"""Reports over fetched documents: form-response sheets and calendars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.config import StudyClock
from cohortlens.operators import responses, schedule
from cohortlens.plans.context import REPORT_CLOCK, prepare
from cohortlens.sources import calendars, sheets
from cohortlens.sources.tables import read_table


def _grids(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, data_dir, "sheet_grids")


def scan_sheet_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form-response rows with named columns."""
    return sheets.scan_sheet_grid(_grids(spark, data_dir))


def select_sheet_range(spark: SparkSession, data_dir: str, tab: str | None = None, a1_range: str = "A1:C50") -> DataFrame:
    """One tab and one A1 rectangle of the form-response grids."""
    return sheets.select_sheet_range(_grids(spark, data_dir), tab, a1_range, columns=("Timestamp", "Participant_ID", "Issue_Type"))


def recent_responses(spark: SparkSession, data_dir: str, clock: StudyClock = REPORT_CLOCK) -> DataFrame:
    """Per form-responses document: recent issue reports."""
    return responses.recent_responses(_grids(spark, data_dir), clock)


def recent_response_rows(spark: SparkSession, data_dir: str, clock: StudyClock = REPORT_CLOCK) -> DataFrame:
    """The recent form responses themselves."""
    return responses.recent_response_rows(_grids(spark, data_dir), clock)


def scan_calendar_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendars available to the study account."""
    prepare(spark)
    return calendars.scan_calendar_list(read_table(spark, data_dir, "calendar_list"))


def _events(spark, data_dir, keep_attendees=False):
    prepare(spark)
    return calendars.union_calendars(read_table(spark, data_dir, "calendar_pages"), keep_attendees=keep_attendees)


def union_calendars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events of the schedule's calendars, stacked in calendar order."""
    return _events(spark, data_dir)


def scan_calendar_events(spark: SparkSession, data_dir: str, clock: StudyClock = REPORT_CLOCK) -> DataFrame:
    """Events of the coming week, a page per calendar at most."""
    return schedule.scan_calendar_events(_events(spark, data_dir), clock)


def filter_appointments(spark: SparkSession, data_dir: str, clock: StudyClock = REPORT_CLOCK) -> DataFrame:
    """Participant sessions among the week's events."""
    return schedule.filter_appointments(scan_calendar_events(spark, data_dir, clock)).select("fetch_id", "item_pos", "summary")


def resolve_attendees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clinician and participant RSVP per calendar event."""
    return schedule.resolve_attendees(_events(spark, data_dir, keep_attendees=True), read_table(spark, data_dir, "staff_directory"))


def appointment_schedule(spark: SparkSession, data_dir: str, clock: StudyClock = REPORT_CLOCK) -> DataFrame:
    """The coming week's participant appointments."""
    events = _events(spark, data_dir, keep_attendees=True)
    appointments = schedule.filter_appointments(schedule.scan_calendar_events(events, clock))
    resolved = schedule.with_attendees(appointments, read_table(spark, data_dir, "staff_directory"))
    return schedule.appointment_schedule(resolved, clock)
