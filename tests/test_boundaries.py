"""Edge cases of the study rules. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cohortlens.config import StudyClock
from cohortlens.operators import demographics, enrollment, followups, gamified, screening, traditional
from cohortlens.operators import targets as tg
from cohortlens.sources.audit import with_log_time
from cohortlens.sources.gameplay import normalize_gameplay
from cohortlens.sources.portal import ingest_portal_sessions
from cohortlens.sources.targets import scan_targets

CLOCK = StudyClock.parse("2026-06-30 12:00:00")
YES = ("r01es_commute", "r01es_local", "r01es_phone", "r01es_computer")
NO = ("r01es_bpd", "r01es_psychotherapy", "r01es_druguse", "medchng", "r01es_medstop", "r01es_medstart")


def _screen_rows(spark, rows):
    cols = ["record_id", "redcap_event_name", "interview_date", "phq8score", *YES, *NO, "r01es_name", "r01es_phonenumber", "r01es_hispanic"]
    data = [(rid, "eligibility_screen_arm_1", d, score, *["1"] * 4, *["0"] * 6, "Sam", "555", "1", i) for i, (rid, d, score) in enumerate(rows)]
    return spark.createDataFrame(data, ", ".join(f"{c} string" for c in cols) + ", export_pos bigint")


def test_score_threshold_and_junk(spark):
    rows = [(f"R{i}", "2026-06-29", s) for i, s in enumerate(["17", "16.9", "NaN", "17d", " 19", "Inf", "", None, "17.0", "1e1"])]
    got = dict(_rows_of(screening.eligibility_flag(_screen_rows(spark, rows)), "record_id", "eligible"))
    assert got == {"R0": True, "R1": False, "R2": False, "R3": False, "R4": True, "R5": True, "R6": False, "R7": False, "R8": True, "R9": False}


def _rows_of(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_window_edges(spark):
    days = {"d7": 7, "d8": 8, "d30": 30, "d31": 31, "tomorrow": -1, "today": 0}
    rows = [(k, (CLOCK.today - dt.timedelta(days=v)).isoformat() + " 09:00:00", "20") for k, v in days.items()]
    records = _screen_rows(spark, rows)
    weekly = screening.weekly_screening_stats(records, CLOCK).first()
    assert weekly.total_screenings == 2  # 7 days back and today; 8 days back and tomorrow are out
    calls = {r.link_to_record_id.rsplit("=", 1)[1] for r in screening.eligible_participants(records, CLOCK).collect()}
    assert calls == {"d7", "d8", "d30", "today"}


def test_week_eight_days_back_is_outside(spark):
    rows = [("a", (CLOCK.today - dt.timedelta(days=8)).isoformat(), "20"), ("b", (CLOCK.today - dt.timedelta(days=7)).isoformat(), "20")]
    assert screening.weekly_screening_stats(_screen_rows(spark, rows), CLOCK).first().total_screenings == 1


def _plays(spark, rows):
    schema = "referral_id string, date_of_event_utc string, event_type string, week_no string, session_no string, turns_completed string, sheet_row bigint"
    return gamified.gameplay_rows(normalize_gameplay(spark.createDataFrame(rows, schema)))


def test_session_four_alone_counts_four_and_null_ids_stay(spark):
    rows = [
        ("P1", "6/20/2026 10:00:00", "Gameplay", "1", "1", "50", 1),
        ("P1", "6/21/2026 10:00:00", "Gameplay", "1", "4", "180", 2),
        ("P1", "6/21/2026 10:00:00", "Gameplay", "1", "4", "180", 2),
        (None, "6/22/2026 10:00:00", "Gameplay", "1", "1", "180", 3),
        ("P2", "6/22/2026 10:00:00", "Gameplay", "1", "1", "180", 5),
        ("P2", "6/23/2026 10:00:00", "Gameplay", "1", "1", "180", 4),
    ]
    report = gamified.weekly_compliance(_plays(spark, rows), CLOCK)
    by_id = {(r.id, r.week): r for r in report.weeks.collect()}
    assert by_id[("P1", 1)].sess_cnt == 4.0
    assert (None, 1) in by_id
    # Sheet order decides the anchor, not time: sheet row 4 comes first.
    anchors = {r.id: r.sheet_row for r in gamified.first_anchor_row(_plays(spark, rows)).collect()}
    assert anchors["P2"] == 4


def test_active_window_edges(spark):
    start = CLOCK.as_of_utc - dt.timedelta(weeks=5)
    stamp = start.strftime("%m/%d/%Y %H:%M:%S")
    rows = [("P9", stamp, "Gameplay", "1", "1", "180", 1)]
    weeks = {r.week: r.time_from_start for r in gamified.weekly_compliance(_plays(spark, rows), CLOCK).weeks.collect()}
    assert 1 not in weeks and weeks[2] == 4.0  # exactly five weeks is outside, four is inside
    sessions = spark.createDataFrame(
        [("T5", 1, start.strftime("%Y-%m-%d %H:%M:%S")), ("T6", 1, (start - dt.timedelta(hours=1)).strftime("%Y-%m-%d %H:%M:%S"))],
        "subject_id string, session int, start_time string",
    )
    ids = {r.id for r in traditional.session_compliance(ingest_portal_sessions(sessions), CLOCK).collect()}
    assert ids == {"T5"}  # the traditional arm keeps w <= 5


def test_expected_sessions_round_half_to_even(spark):
    start = CLOCK.as_of_utc - dt.timedelta(days=4.375)  # w = 0.625, w * 4 = 2.5
    sessions = spark.createDataFrame([("T1", 1, start.strftime("%Y-%m-%d %H:%M:%S"))], "subject_id string, session int, start_time string")
    row = traditional.session_compliance(ingest_portal_sessions(sessions), CLOCK).first()
    assert (row.expected_sessions, row.weeks_from_start) == (2, 0.62)


def test_enrollment_edges(spark):
    rows = [
        ("E1", "NA", "2026-06-01", 1),
        ("E2", "G2", "", 2),
        ("E2", "", "2026-05-02", 3),
        ("E3", None, "2026-06-03", 4),
    ]
    records = spark.createDataFrame(rows, "record_id string, guid string, interview_date string, export_pos bigint")
    got = {r.record_id: r.earliest for r in enrollment.enrolled_records(records).collect()}
    assert got == {"E2": dt.date(2026, 5, 2)}


def test_plan_before_after_and_zero_targets(spark):
    plan = scan_targets(
        spark.createDataFrame(
            [("1-Jan-26", 0, 0, 0, 0), ("1-Mar-26", 8, 8, 0, 0)], "Date string, Target int, Total int, Minority int, Hispanic int"
        )
    )
    got = {r.day: (r.target, r.total, r.source) for r in tg.target_asof_lookup(spark, plan, dt.date(2025, 12, 31), dt.date(2026, 4, 1)).collect()}
    assert got[dt.date(2025, 12, 31)] == (15, 600, "default")
    assert got[dt.date(2026, 1, 15)] == (0, 0, "month")
    assert got[dt.date(2026, 2, 10)] == (0, 0, "earlier")
    assert got[dt.date(2026, 4, 1)] == (8, 8, "earlier")
    stats = spark.createDataFrame([(5, 1)], "total_enrolled bigint, weekly_enrolled bigint")
    zero = {r.metric: r for r in tg.enrollment_progress(spark, stats, plan, StudyClock.parse("2026-01-20 12:00:00")).collect()}
    assert zero["weekly"].pct == 0.0 and zero["weekly"].goal == 0 and zero["weekly"].goal_reached


def test_followup_edges(spark):
    entries = [
        (1, "2026-01-01 10:00", "Completed W4 Acute [IN-PERSON]", "", "A"),
        (2, "2026-04-06 10:00", "Completed W4 Acute [IN-PERSON]", "", "A"),
        (3, "2026-04-22 10:00", "Completed W4 Acute [IN-PERSON]", "", "B"),
        (4, "2026-04-23 10:00", "Completed W4 Acute\n[IN-PERSON]", "", "C"),
        (5, "2026-04-23 10:00", "Update record", "Completed W12 Booster [REMOTE]", "C"),
        (6, "2026-04-20 10:00", "Completed W4 Acute [IN-PERSON]", "", "D"),
        (7, "2026-04-21 10:00", "Completed W4 Acute [IN-PERSON]", "", "E"),
    ]
    log = spark.createDataFrame(entries, "log_id bigint, timestamp string, action string, details string, record string").withColumn("username", F.lit("u"))
    flags = followups.record_flags(followups.tag_log_events(with_log_time(log)))
    got = {(r.record_id, r.follow_up_type): r.days_until_due for r in followups.upcoming_followups(flags, CLOCK).collect()}
    # A: the later anchor moves the dates (Week 16 due 06-29). B: Week 12 due 06-17. C: a line
    # break inside the action still matches, and a completion written only in the details does
    # not count. D's Week 12 is 15 days overdue and drops; E's, 14 days overdue, stays; both
    # Week 16 milestones are 13 and 14 days ahead and stay.
    assert got == {
        ("A", "Week 16"): -1,
        ("B", "Week 12"): -13,
        ("C", "Week 12"): -12,
        ("E", "Week 12"): -14,
        ("D", "Week 16"): 13,
        ("E", "Week 16"): 14,
    }


def test_demographic_edges(spark):
    def row(rid, event, ticks, eth, sex, dob, pos):
        t = ["1" if n in ticks else "0" for n in range(1, 8)]
        return (rid, event, *t, eth, sex, dob, pos)

    rows = [
        row("D1", "eligibility_screen_arm_1", {2, 5}, "", "1", "1990-01-01", 1),
        row("D1", "eligibility_screen_arm_1", {3}, "", "2", "1950-01-01", 2),
        row("D2", "eligibility_screen_arm_1", set(), "", "", "1920-01-01", 3),
    ]
    cols = ", ".join(f"raceid___{n} string" for n in range(1, 8))
    records = spark.createDataFrame(
        rows, f"record_id string, redcap_event_name string, {cols}, demo_ethnicity string, gender_identity string, interview_age string, export_pos bigint"
    )
    profile = demographics.demographic_profile(records, CLOCK)
    got = sorted(_rows_of(profile, "export_pos", "race", "sex", "age", "ethnicity"))
    # Two ticks: the highest wins. A repeated screening row keeps its own race but the first row's sex and age.
    assert got == [(1, "White", "Male", 36, "Unknown"), (2, "Black", "Male", 36, "Unknown"), (3, "Unknown", "Unknown", 106, "Unknown")]
    bands = {r.Category: r.Count for r in demographics.age_histogram(spark, profile).collect()}
    assert bands["35-44"] == 2 and bands["<18"] == 0 and sum(bands.values()) == 2  # 106 falls in no band
    freq = {(r.dimension, r.Category): r.Percentage for r in demographics.category_frequencies(spark, profile).collect()}
    assert freq[("ethnicity", "No data")] == ""
    one = demographics.demographic_summary(profile.filter("export_pos = 3")).collect()
    assert [r.Value for r in one] == ["1", "106.0 (SD=NA), Range: 106-106"]
    empty = demographics.demographic_summary(profile.filter("export_pos < 0")).collect()
    assert [(r.Metric, r.Value) for r in empty] == [("Total Participants", "0")]
