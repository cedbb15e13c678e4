"""Each study rule on a few rows, with answers worked out by hand.

The people, names, dates and log entries are made up for these tests. The comments
show the arithmetic behind the less obvious figures.
"""

from __future__ import annotations

import pytest

from cohortlens.config import StudyClock
from cohortlens.operators import demographics, enrollment, followups, gamified, responses, screening, surveys, targets, traditional
from cohortlens.sources.audit import with_log_time
from cohortlens.sources.gameplay import normalize_gameplay
from cohortlens.sources.portal import ingest_portal_sessions
from cohortlens.sources.targets import scan_targets

NOW = StudyClock.parse("2025-11-18 08:00:00")


def table(spark, columns: str, *rows, kinds: dict | None = None):
    """A text table from rows of values; ``kinds`` names the columns of other types."""
    names = columns.split()
    return spark.createDataFrame(list(rows), ", ".join(f"{n} {(kinds or {}).get(n, 'string')}" for n in names))


def values(df, columns: str):
    return sorted(df.select(*columns.split()).collect())


def test_portal_sessions_against_four_a_week(spark):
    sessions = [
        ("K-20", "2025-11-06 20:00:00"),  # 11.5 days ago: 1.64 weeks, 6.57 sessions expected
        ("K-20", "2025-11-08 09:00:00"),
        ("K-20", "2025-11-09 09:00:00"),
        ("K-21", "2025-11-14 20:00:00"),  # 3.5 days ago: half a week, 2 expected
        ("QA_test_9", "2025-11-10 09:00:00"),
        ("K-22", "2025-08-01 09:00:00"),  # past the active weeks
    ]
    raw = table(spark, "subject_id session start_time", *((s, i + 1, t) for i, (s, t) in enumerate(sessions)), kinds={"session": "int"})
    report = traditional.session_compliance(ingest_portal_sessions(raw), NOW)
    got = values(report, "id current_week weeks_from_start total_sessions expected_sessions sessions_behind start_date status")
    assert got == [("K-20", 2, 1.64, 3, 7, 4, "2025-11-06", "Behind by 4"), ("K-21", 1, 0.5, 1, 2, 1, "2025-11-14", "Behind by 1")]


GAMES = "referral_id date_of_event_utc event_type week_no session_no turns_completed sheet_row"


def games(spark):
    played = [
        ("R-07", "11/04/2025 20:00:00", "Gameplay", "1", "1", "180"),  # 13.5 days ago: 1.93 weeks
        ("R-07", "11/06/2025 20:00:00", "Gameplay", "1", "3", "180"),
        ("R-07", "11/07/2025 20:00:00", "Gameplay", "1", "4", "90"),
        ("R-08", "11/15/2025 08:00:00", "Gameplay", "1", "1", "180"),  # 3 days ago: 0.43 weeks
        ("R-08", "11/16/2025 08:00:00", "Gameplay", "1", "2", "178"),
        ("R-08", "11/17/2025 08:00:00", "Settings Change", "1", "5", "180"),
        ("demo_test", "11/15/2025 08:00:00", "Gameplay", "1", "1", "180"),
    ]
    rows = normalize_gameplay(table(spark, GAMES, *((*g, i) for i, g in enumerate(played)), kinds={"sheet_row": "bigint"}))
    return gamified.gameplay_rows(rows)


def test_game_weeks(spark):
    report = gamified.weekly_compliance(games(spark), NOW)
    weeks = values(report.weeks, "id week sess_cnt time_from_start expect_cnt late")
    assert weeks == [
        ("R-07", 1, 3.0, 1.93, 7.71, True),  # 13.5 / 7 * 4
        ("R-07", 2, 0.0, 0.93, 3.71, True),
        ("R-08", 1, 1.0, 0.43, 1.71, False),  # one more session would reach it
    ]
    assert values(gamified.late_weeks(report.weeks), "id week") == [("R-07", 1), ("R-07", 2)]
    assert values(report.short_sessions, "id turns") == [("R-08", 178.0)]


def test_game_summary_status_and_counters(spark):
    report = gamified.weekly_compliance(games(spark), NOW)
    summary = gamified.participant_summary(report.weeks)
    rows = {r.id: r for r in summary.collect()}
    assert rows["R-07"].sessions_behind == pytest.approx(1.93 * 4 - 3) and rows["R-08"].sessions_behind == pytest.approx(0.43 * 4 - 1)
    assert values(gamified.behind_participants(summary, 1), "id") == [("R-07",)]
    counted = gamified.compliance_counters(games(spark), NOW).first().asDict()
    assert counted == {"active_weeks": 3, "late_weeks": 2, "short_sessions": 1, "participants": 2, "behind": 2, "on_schedule": 0}


PASSING = {"r01es_commute": "1", "r01es_local": "1", "r01es_phone": "1", "r01es_computer": "1", "r01es_bpd": "0", "r01es_psychotherapy": "0"}
PASSING |= {"r01es_druguse": "0", "medchng": "0", "r01es_medstop": "0", "r01es_medstart": "0"}


def screened(spark):
    people = [
        ("S1", "2025-11-17", "17", "Iris Novak", "1", {}),  # the least score that passes
        ("S2", "2025-11-14", "24", "Tomas Berg", "0", {}),
        ("S3", "2025-11-15", "16.9", "Mina Sole", "1", {}),
        ("S4", "2025-10-30", "20", None, "1", {}),  # in the last month, not the last week
        ("S5", "2025-11-16", "20", "Ole Lund", "1", {"r01es_bpd": "1"}),
        ("S6", "NA", "20", "Ada Quist", "1", {}),
    ]
    columns = "record_id redcap_event_name interview_date phq8score r01es_name r01es_phonenumber r01es_hispanic export_pos " + " ".join(PASSING)
    rows = [(i, "eligibility_screen_arm_1", d, s, n, "555 0199", h, k, *(PASSING | odd).values()) for k, (i, d, s, n, h, odd) in enumerate(people)]
    return table(spark, columns, *rows, kinds={"export_pos": "bigint"})


def plan(spark):
    months = [("1-Sep-25", 8, 40), ("1-Oct-25", 8, 48), ("1-Nov-25", 20, 68), ("1-Dec-25", 20, 88)]
    number = dict.fromkeys(("Target", "Total", "Minority", "Hispanic"), "int")
    return scan_targets(table(spark, "Date Target Total Minority Hispanic", *((*m, 0, 0) for m in months), kinds=number))


def test_screening_week_call_list_and_target(spark):
    stats = screening.weekly_screening_stats(screened(spark), NOW)
    assert tuple(stats.select("total_screenings", "eligible_count", "hispanic_count").first()) == (4, 2, 1)
    assert values(screening.eligible_participants(screened(spark), NOW), "first_name") == [("Iris",), ("Tomas",), ("Unknown",)]
    against = targets.screening_vs_target(stats, plan(spark), NOW).orderBy("position").collect()
    assert [r.Count for r in against] == ["4", "2", "1", "5", "-3"]  # 20 a month are 5 a week


def test_enrollment_and_plan(spark):
    rows = [
        ("E1", "week_0_eligibility_arm_1", "GA1", "2025-11-13", 0),
        ("E2", "week_0_eligibility_arm_1", "GA2", "2025-10-05", 1),
        ("E2", "baseline_arm_1", "", "2025-09-20 10:00", 2),
        ("E3", "week_0_eligibility_arm_1", "NA", "2025-11-14", 3),
        ("E4", "week_0_eligibility_arm_1", "GA4", "soon", 4),
    ]
    enrolled = enrollment.enrolled_records(table(spark, "record_id redcap_event_name guid interview_date export_pos", *rows, kinds={"export_pos": "bigint"}))
    stats = enrollment.enrollment_stats(enrolled, NOW)
    s = stats.first()
    assert (s.total_enrolled, s.weekly_enrolled, s.valid_dates_count) == (3, 1, 2)
    assert (s.current_month, s.date_range) == ("November 2025", "2025-09-20 to 2025-11-13")
    assert values(enrollment.enrolled_without_dates(enrolled), "record_id") == [("E4",)]
    monthly = enrollment.monthly_enrollment(enrolled)
    assert values(monthly, "month count") == [("2025-09", 1), ("2025-11", 1)]
    progress = values(targets.enrollment_progress(spark, stats, plan(spark), NOW), "metric actual goal pct remaining band")
    assert progress == [("total", 3, 68, 4.4, 65, "red"), ("weekly", 1, 5, 20.0, 4, "red")]
    months = values(targets.monthly_vs_target(plan(spark), monthly, NOW), "month_key Target Actual Percent")
    assert months == [("2025-09", 8, 1, "12.5%"), ("2025-10", 8, 0, "0%"), ("2025-11", 20, 1, "5%")]


def test_followups(spark):
    visit = "Completed W4 Acute [IN-PERSON]"
    log = [
        ("2025-09-20 10:00", visit, "", "F1"),  # 56 days later: 15 November
        ("2025-08-26 10:00", "Update record", "note = 'W4 acute, seen in person'", "F2"),  # 84 days later: today
        ("2025-06-10 10:00", visit, "", "F3"),  # 168 days later: 25 November
        ("2025-09-24 10:00", visit, "", "F4"),
        ("2025-10-02 10:00", "Update record", "Reason given for withdrawal", "F4"),
        ("2025-09-25 10:00", visit, "", "F5"),
        ("2025-11-12 10:00", "Completed W12 Booster [REMOTE]", "", "F5"),
        ("2025-05-01 10:00", visit, "", "F6"),
        ("2025-09-22 10:00", visit, "", "F6"),  # the later visit counts: 17 November
        ("2025-09-22 10:00", visit, "", ""),
    ]
    raw = table(spark, "log_id timestamp username action details record", *((i, t, "staff", a, d, r) for i, (t, a, d, r) in enumerate(log)), kinds={"log_id": "bigint"})
    tagged = followups.tag_log_events(with_log_time(raw))
    due = followups.upcoming_followups(followups.record_flags(tagged), NOW)
    assert values(due, "record_id follow_up_type due_date days_until_due status") == [
        ("F1", "Week 12", "2025-11-15", -3, "Overdue by 3 days"),
        ("F2", "Week 16", "2025-11-18", 0, "Due Today"),
        ("F3", "Week 28", "2025-11-25", 7, "Due in 7 days"),
        ("F6", "Week 12", "2025-11-17", -1, "Overdue by 1 days"),
    ]
    assert values(followups.distinct_flagged_records(spark, tagged), "tag records") == [
        ("anchor", 6), ("done_w12", 1), ("done_w16", 0), ("done_w28", 0), ("withdrawal", 1),
    ]


def test_demographics(spark):
    boxes = [f"raceid___{n}" for n in range(1, 8)]
    ticks = lambda *on: ["1" if n in on else "0" for n in range(1, 8)]
    rows = [
        ("D1", "eligibility_screen_arm_1", *ticks(2, 5), "", "1", "2000-11-10", 0),  # the higher box counts
        ("D1", "week_0_eligibility_arm_1", *ticks(), "2", "", "", 1),
        ("D2", "eligibility_screen_arm_1", *ticks(), "", "2", "1980-12-01 (about)", 2),
        ("D3", "eligibility_screen_arm_1", *ticks(3), "", "", "unknown", 3),
        ("D3", "week_4_arm_1", *ticks(), "1", "1", "1990-01-01", 4),  # another event says nothing
    ]
    columns = f"record_id redcap_event_name {' '.join(boxes)} demo_ethnicity gender_identity interview_age export_pos"
    profile = demographics.demographic_profile(table(spark, columns, *rows, kinds={"export_pos": "bigint"}), NOW)
    people = {r.record_id: (r.race, r.age) for r in profile.collect()}
    assert people == {"D1": ("White", 25), "D2": ("Unknown", 44), "D3": ("Black", None)}
    # Ages 25 and 44: mean 34.5, sample deviation 19 / sqrt(2).
    assert dict(demographics.demographic_summary(profile).collect()) == {"Total Participants": "3", "Age (years)": "34.5 (SD=13.4), Range: 25-44"}
    shares = demographics.category_frequencies(spark, profile).where("dimension = 'race'")
    assert {tuple(r)[1:] for r in shares.collect()} == {(c, 1, "33.3%") for c in ("White", "Black")}  # of all three


def test_surveys(spark):
    fields = ["record_id", "mood_timestamp", "mood_q1", "mood_complete", "sleep_complete", "pain_timestamp"]
    dictionary = table(spark, "field_name form_name field_type field_order", *((f, "x", "text", i) for i, f in enumerate(fields)), kinds={"field_order": "int"})
    names = surveys.instrument_names(dictionary)
    assert names == ["mood", "sleep", "pain"]
    rows = [("V1", "2025-11-01 09:00:00", "", "0", 0), ("V2", "", None, "", 1), ("V3", "", "2", "", 2)]
    records = table(spark, "record_id mood_timestamp mood_complete sleep_complete export_pos", *rows, kinds={"export_pos": "bigint"})
    done = surveys.survey_completions(surveys.unpivot_surveys(records, names))
    assert values(done, "record_id survey_instrument survey_timestamp survey_complete") == [
        ("V1", "mood", "2025-11-01 09:00:00", ""), ("V1", "sleep", "", "0"), ("V3", "mood", "", "2"),
    ]


def test_recent_answers_by_the_documents_own_header(spark):
    sheet = [["Issue", "Sent at"], ["late", "11/10/2025 09:00:00"], ["lost", "10/20/2025 09:00:00"], ["none", "2025-11-17T09:00:00"], ["cut"]]
    grids = spark.createDataFrame([(4, "Form Responses 1", sheet)], "fetch_id bigint, tab_name string, values array<array<string>>")
    for column, recent in (("Sent at", 1), ("Sent_at", 1), (2, 1), ("Timestamp", 0), (9, 0)):
        assert responses.recent_responses(grids, NOW, timestamp_col=column).first().recent_count == recent
        assert responses.recent_response_rows(grids, NOW, timestamp_col=column).count() == recent
