"""Results do not depend on how the input happens to be partitioned."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cohortlens.config import StudyClock
from cohortlens.operators import demographics, enrollment, followups, gamified, traditional
from cohortlens.sources.audit import with_log_time
from cohortlens.sources.gameplay import normalize_gameplay
from cohortlens.sources.portal import ingest_portal_sessions

CLOCK = StudyClock.parse("2026-06-30 12:00:00")


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("parts", [1, 7])
def test_gamified_summary_is_partition_independent(spark, odd_dir, parts):
    raw = spark.read.parquet(f"{odd_dir}/gameplay_log.parquet")
    shuffled = raw.repartition(parts, F.rand(seed=parts))

    def run(df):
        return gamified.participant_summary(gamified.weekly_compliance(gamified.gameplay_rows(normalize_gameplay(df)), CLOCK).weeks)

    _same(run(raw), run(shuffled))


@pytest.mark.parametrize("parts", [1, 5])
def test_other_reports_are_partition_independent(spark, odd_dir, parts):
    sessions = spark.read.parquet(f"{odd_dir}/portal_sessions.parquet")
    _same(
        traditional.session_compliance(ingest_portal_sessions(sessions), CLOCK),
        traditional.session_compliance(ingest_portal_sessions(sessions.repartition(parts, F.rand(seed=3))), CLOCK),
    )
    records = spark.read.parquet(f"{odd_dir}/record_export.parquet")
    shuffled = records.repartition(parts, F.rand(seed=4))
    _same(demographics.demographic_profile(records, CLOCK), demographics.demographic_profile(shuffled, CLOCK))
    _same(enrollment.enrolled_records(records), enrollment.enrolled_records(shuffled))
    log = spark.read.parquet(f"{odd_dir}/audit_log.parquet")
    a = followups.record_flags(followups.tag_log_events(with_log_time(log)))
    b = followups.record_flags(followups.tag_log_events(with_log_time(log.repartition(parts, F.rand(seed=5)))))
    _same(followups.upcoming_followups(a, CLOCK), followups.upcoming_followups(b, CLOCK))


def test_one_participant_holding_a_third_of_rows(spark, odd_dir):
    """A device that floods the sheet does not change anyone else's figures."""
    raw = spark.read.parquet(f"{odd_dir}/gameplay_log.parquet")
    hot = raw.filter(F.col("referral_id") == "P00000417")
    flood = hot.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(5)))).drop("copy")
    inflated = raw.unionByName(flood)
    hot_share = inflated.filter(F.col("referral_id") == "P00000417").count() / inflated.count()
    assert hot_share >= 1 / 3

    def run(df):
        return gamified.max_session_per_week(gamified.gameplay_rows(normalize_gameplay(df)))

    _same(run(raw), run(inflated))


def test_results_do_not_depend_on_the_session_time_zone(spark, odd_dir):
    from cohortlens.operators import followups
    from cohortlens.sources.audit import with_log_time

    def run():
        gp = gamified.gameplay_rows(normalize_gameplay(spark.read.parquet(f"{odd_dir}/gameplay_log.parquet")))
        weeks = gamified.weekly_compliance(gp, CLOCK).weeks
        log = with_log_time(spark.read.parquet(f"{odd_dir}/audit_log.parquet"))
        frames = [
            gamified.participant_summary(weeks),
            followups.upcoming_followups(followups.record_flags(followups.tag_log_events(log)), CLOCK),
            traditional.session_compliance(ingest_portal_sessions(spark.read.parquet(f"{odd_dir}/portal_sessions.parquet")), CLOCK),
            weeks.select("id", "week", F.unix_micros("start").alias("start")),
        ]
        return [sorted(map(tuple, f.collect()), key=str) for f in frames]

    baseline = run()
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        shifted = run()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert shifted == baseline
