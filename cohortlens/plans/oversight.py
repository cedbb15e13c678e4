"""Reports that draw on several exports, and those over record batches and saved reports."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.config import StudyClock
from cohortlens.operators import demographics, gamified, oversight, screening, surveys, traditional
from cohortlens.operators.asof import as_of_join
from cohortlens.operators.followups import send_text
from cohortlens.plans import compliance, documents, followups, records
from cohortlens.plans.context import REPORT_CLOCK, prepare, run_folder, work_root
from cohortlens.sources import audit, batches
from cohortlens.sources.tables import read_table


def study_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Participant flow of the trial by screening month."""
    tagged = followups.tag_log_events(spark, data_dir)
    players = compliance.completed_sessions(spark, data_dir).select("id")
    trained = players.unionByName(read_table(spark, data_dir, "portal_sessions").select(F.col("subject_id").alias("id")))
    return oversight.study_flow(read_table(spark, data_dir, "record_export"), records.enrolled(spark, data_dir), trained, tagged)


def training_adherence(spark: SparkSession, data_dir: str, clock: StudyClock = REPORT_CLOCK) -> DataFrame:
    """Attendance in both arms by start month and study week."""
    sessions = traditional.real_sessions(compliance.typed_sessions(spark, data_dir))
    best = compliance.max_session_per_week(spark, data_dir)
    return oversight.training_adherence(compliance.week_grid(spark, data_dir), best, sessions, clock)


def daily_worklist(spark: SparkSession, data_dir: str, clock: StudyClock = REPORT_CLOCK) -> DataFrame:
    """Everyone and every appointment that staff should look at today, in order."""
    last = lambda c: F.asc_nulls_last(c)
    work_root(spark)
    games = gamified.with_status(compliance.participant_summary(spark, data_dir, clock))
    due = followups.upcoming_followups(spark, data_dir, clock)
    calls = documents.appointment_schedule(spark, data_dir, clock)
    places = documents.union_calendars(spark, data_dir).select("fetch_id", "item_pos", "source_pos")
    lists = [
        oversight.work_list("gamified", games, "id", F.col("status"), F.desc("sessions_behind"), last("id")),
        oversight.work_list("traditional", compliance.session_compliance(spark, data_dir, clock), "id", F.col("status"), F.desc("sessions_behind"), last("id")),
        oversight.work_list("followups", due, "record_id", F.concat("follow_up_type", F.lit(": "), send_text()), "days_until_due", last("record_id"), "follow_up_type"),
        oversight.work_list("appointments", calls.join(places, ["fetch_id", "item_pos"]), "Event", F.col("Time"), "SortDate", "source_pos", "fetch_id", "item_pos"),
    ]
    return reduce(DataFrame.unionByName, lists)


def enrolled_demographics(spark: SparkSession, data_dir: str, clock: StudyClock = REPORT_CLOCK) -> DataFrame:
    """Demographic report of the enrolled cohort."""
    everyone = read_table(prepare(spark), data_dir, "record_export")
    profile = demographics.demographic_profile(everyone, clock, enrolled_ids=records.enrolled(spark, data_dir))
    ages, categories = demographics.age_histogram(spark, profile), demographics.category_frequencies(spark, profile)
    return oversight.demographic_report(demographics.demographic_summary(profile), ages, categories)


def codebook_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completeness of each dictionary field per study event, and values outside its choices."""
    return oversight.codebook_check(read_table(spark, data_dir, "record_export"), read_table(spark, data_dir, "data_dictionary"))


def record_audit_trail(
    spark: SparkSession,
    data_dir: str,
    begin: dt.datetime | None = dt.datetime(2026, 1, 1),
    end: dt.datetime | None = dt.datetime(2026, 3, 31, 12),
) -> DataFrame:
    """What was done to the enrolled records between two times (UTC), and by whom."""
    prepare(spark)
    return audit.audit_trail(read_table(spark, data_dir, "audit_log"), records.enrolled(spark, data_dir), begin, end)


def survey_completions_filtered(
    spark: SparkSession, data_dir: str, instruments=("week4_survey", "baseline_survey", "exit_survey", "no_such_survey")
) -> DataFrame:
    """Survey activity of chosen surveys for everyone who has a portal session."""
    people = read_table(spark, data_dir, "portal_sessions").select(F.col("subject_id").alias("record_id")).distinct()
    return surveys.survey_completions(records.unpivot_surveys(spark, data_dir, instruments)).join(people, "record_id", "left_semi").select(
        "export_pos", "record_id", "survey_instrument", "survey_timestamp", "survey_complete"
    )


def scan_records_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every object of every readable record batch."""
    return batches.scan_records_json(read_table(prepare(spark), data_dir, "record_batches")).drop("exported_at")


def unreadable_record_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record batches that hold no JSON array of objects."""
    return batches.unreadable_batches(read_table(prepare(spark), data_dir, "record_batches"))


def current_records(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Merge the landed batches into the table of current records (a new one unless
    ``table_path`` names one) and return it."""
    work_root(prepare(spark))
    path = table_path or f"{run_folder(spark, 'current_records')}/table"
    current = batches.merge_record_batches(spark, read_table(spark, data_dir, "record_batches"), path)
    return current.select(*batches.RECORD_KEY, "exported_at", *(f for f in batches.RECORD_FIELDS if f not in batches.RECORD_KEY))


def state_at_log_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the latest export before each audit-log entry said about the record's screening."""
    work_root(prepare(spark))
    exported = batches.scan_records_json(read_table(spark, data_dir, "record_batches"))
    screened = screening.screening_rows(exported)
    states = screened.select("record_id", "exported_at", "batch_id", "pos", "phq8score", screening.eligibility(screened).alias("eligible"))
    entries = audit.with_log_time(read_table(spark, data_dir, "audit_log")).select("log_id", "record", "log_ts")
    joined = as_of_join(entries, states, "record", "log_ts", "record_id", ["exported_at", "batch_id", "pos"])
    return joined.select("log_id", "record", "log_ts", "state.exported_at", "state.phq8score", "state.eligible")


def scan_report(
    spark: SparkSession,
    data_dir: str,
    report_id: str = "2113",
    begin: dt.date | None = dt.date(2026, 1, 1),
    end: dt.date | None = dt.date(2026, 3, 31),
) -> DataFrame:
    """The rows of a saved report whose interview date is in a range."""
    fields = ["interview_date", "guid", "baseline_survey_timestamp"]
    return batches.scan_saved_report(read_table(prepare(spark), data_dir, "saved_reports"), report_id, fields, "interview_date", begin, end)
