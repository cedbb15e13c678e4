"""Sheets and calendars: hand-written documents with odd shapes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

from cohortlens.config import StudyClock
from cohortlens.operators import responses, schedule
from cohortlens.sources import calendars, sheets

CLOCK = StudyClock.parse("2026-06-30 12:00:00")
HEADER = ["Timestamp", "Participant ID", "Issue Type", "Description", "Contact Preference"]

GRID_SCHEMA = "fetch_id bigint, tab_name string, values array<array<string>>"


def _grids(spark):
    # Made-up form responses for the test.
    return spark.createDataFrame(
        [
            (1, "Form Responses 1", [HEADER, ["6/20/2026 9:05:01", "P1", "Login problem"], ["2026-06-25T08:00:00", "P2", "Other", "d", "Email", "extra"], []]),
            (2, "Form Responses 1", [HEADER]),
            (3, "Form Responses 1", None),
            (4, "Sheet1", [["Timestamp", "Issue Type", "Participant ID"], ["06/29/2026 23:59:59", "App crashed", "P3"], ["6/1/2026 1:1:1", "x", "P4"]]),
            (5, "Form Responses 1", [HEADER, ["6/16/2026 12:00:00", "P5"], ["6/16/2026 11:59:59", "P6"]]),
        ],
        GRID_SCHEMA,
    )


def test_scan_sheet_grid_names_and_short_rows(spark):
    got = {(r.fetch_id, r.row_number): r for r in sheets.scan_sheet_grid(_grids(spark)).collect()}
    assert set(got) == {(1, 1), (1, 2), (1, 3), (4, 1), (4, 2), (5, 1), (5, 2)}
    assert got[(1, 1)].Description is None and got[(1, 1)].Issue_Type == "Login problem"
    assert got[(1, 2)].Contact_Preference == "Email"
    assert got[(1, 3)].Timestamp is None
    assert got[(4, 1)].Participant_ID == "P3" and got[(4, 1)].Issue_Type == "App crashed" and got[(4, 1)].Description is None


def test_select_sheet_range_rectangle(spark):
    got = sorted(tuple(r) for r in sheets.select_sheet_range(_grids(spark), None, "A1:B2", ("Timestamp", "Issue_Type", "Participant_ID")).collect())
    assert got == [(4, 1, "06/29/2026 23:59:59", "App crashed", None)]


def test_recent_responses_counts_and_cutoff(spark):
    got = {r.fetch_id: (r.total_rows, r.recent_count, r.has_recent, r.cutoff_date) for r in responses.recent_responses(_grids(spark), CLOCK).collect()}
    cut = dt.date(2026, 6, 16)
    assert got == {1: (3, 1, True, cut), 2: (0, 0, False, cut), 3: (0, 0, False, cut), 5: (2, 1, True, cut)}
    rows = sorted((r.fetch_id, r.row_number) for r in responses.recent_response_rows(_grids(spark), CLOCK).collect())
    assert rows == [(1, 1), (5, 1)]


ATT = T.ArrayType(T.StructType([T.StructField("email", T.StringType()), T.StructField("responseStatus", T.StringType())]))
ITEM = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("id", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("summary", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("start", T.StructType([T.StructField("dateTime", T.StringType()), T.StructField("date", T.StringType()), T.StructField("timeZone", T.StringType())])),
        T.StructField("attendees", ATT),
    ]
)
PAGES = T.StructType([T.StructField("fetch_id", T.LongType()), T.StructField("calendar_id", T.StringType()), T.StructField("items", T.ArrayType(ITEM))])


def _item(i, summary, dt_text=None, date_text=None, desc=None, attendees=None):
    return ("calendar#event", f"e{i}", "confirmed", summary, desc, (dt_text, date_text, "America/Chicago"), attendees)


def test_schedule_resolves_times_clinicians_and_sessions(spark):
    a, b = calendars.SCHEDULE_CALENDARS
    # Made-up events and staff for the test.
    staff = spark.createDataFrame(
        [("doc@x.org", "Dana Doc", "dd", "clinician"), ("coord@x.org", "Cora Ord", "co", "coordinator")],
        "email string, display_name string, username string, role string",
    )
    pages = spark.createDataFrame(
        [
            (
                1,
                a,
                [
                    _item(1, "Focus Training Session - visit", "2026-06-30T09:15:00-05:00", attendees=[("p1@y.org", "accepted"), ("doc@x.org", "accepted"), ("p1@y.org", None)]),
                    _item(2, "Lab meeting", "2026-06-30T10:00:00Z"),
                    _item(3, "focus training session", None, "2026-07-01", attendees=[(None, "declined"), ("p2@y.org", "tentative")]),
                ],
            ),
            (
                2,
                b,
                [
                    _item(4, "Clinician Follow-Up Interview:   Sam ", "2026-07-03T16:30:00", desc="Participant: P9<br>Which Session Event?:  Wk 12<br>x"),
                    _item(5, "clinician follow-up interview", "2026-07-02T08:00:00-05:00", desc="Which Session Event?: Wk 4"),
                    _item(6, "Clinician Follow-Up Interview: Ann", "2026-07-20T08:00:00Z"),
                ],
            ),
            (3, "c_other@group.calendar.example.org", [_item(7, "Focus Training Session", "2026-06-30T09:00:00Z")]),
        ],
        PAGES,
    )
    events = calendars.union_calendars(pages, keep_attendees=True)
    appts = schedule.filter_appointments(schedule.scan_calendar_events(events, CLOCK))
    got = {r.Event: r for r in schedule.appointment_schedule(schedule.with_attendees(appts, staff), CLOCK).collect()}
    assert set(got) == {"Focus Training Session - visit", "focus training session", "Clinician Follow-Up Interview:   Sam ", "clinician follow-up interview"}
    v = got["Focus Training Session - visit"]
    assert (v.Time, v.Clinician, v.Session, v.Participant_Accepted, v.IsToday) == ("Today 09:15 AM", "Dana", "Screening", "", True)
    d = got["focus training session"]
    assert (d.Time, d.Clinician, d.Participant_Accepted, d.SortDate) == ("Tomorrow (All Day)", "TBD", "Maybe", dt.datetime(2026, 7, 1))
    s = got["Clinician Follow-Up Interview:   Sam "]
    assert (s.Time, s.Clinician, s.Session) == ("Fri 07/03 04:30 PM", "Sam", "Wk 12")
    lower = got["clinician follow-up interview"]
    assert (lower.Session, lower.Clinician) == ("Screening", "TBD")


def test_per_calendar_limit_applies_in_source_order(spark):
    a, _ = calendars.SCHEDULE_CALENDARS
    items = [_item(i, "Focus Training Session", "2026-07-01T10:00:00Z") for i in range(5)]
    pages = spark.createDataFrame([(1, a, items[:3]), (2, a, items[3:])], PAGES)
    from cohortlens.config import StudyProtocol

    kept = schedule.scan_calendar_events(calendars.union_calendars(pages), CLOCK, StudyProtocol(calendar_page_size=4)).collect()
    assert sorted((r.fetch_id, r.item_pos) for r in kept) == [(1, 0), (1, 1), (1, 2), (2, 0)]


def test_today_is_the_site_date_for_timed_events_and_utc_for_all_day(spark):
    a, _ = calendars.SCHEDULE_CALENDARS
    early = StudyClock.parse("2026-07-01 03:00:00")  # 22:00 on June 30 in Chicago
    items = [
        _item(1, "Focus Training Session", "2026-07-01T09:00:00-05:00"),
        _item(2, "Focus Training Session", None, "2026-07-01"),
    ]
    pages = spark.createDataFrame([(1, a, items)], PAGES)
    events = calendars.union_calendars(pages, keep_attendees=True)
    appts = schedule.filter_appointments(schedule.scan_calendar_events(events, early))
    no_staff = spark.createDataFrame([], "email string, display_name string, username string, role string")
    got = {r.item_pos: (r.Time, r.IsToday) for r in schedule.appointment_schedule(schedule.with_attendees(appts, no_staff), early).collect()}
    assert got == {0: ("Tomorrow 09:00 AM", False), 1: ("Today (All Day)", True)}


def test_attendee_resolution_paths_agree(spark, sf01):
    events = calendars.union_calendars(spark.read.parquet(f"{sf01}/calendar_pages.parquet"), keep_attendees=True)
    staff = spark.read.parquet(f"{sf01}/staff_directory.parquet")
    inline = schedule.resolve_attendees(events, staff)
    joined = schedule._resolve_by_join(events, schedule.clinician_map(staff).dropDuplicates(["email"]))
    assert inline.count() == joined.count() > 0
    assert inline.exceptAll(joined).count() == 0 and joined.exceptAll(inline).count() == 0
