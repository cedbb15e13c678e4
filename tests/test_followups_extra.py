"""Approximate distinct counts and follow-up edge cases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cohortlens.config import StudyClock
from cohortlens.operators import followups as fu
from cohortlens.sources.audit import with_log_time


def test_approx_distinct_is_within_tolerance(spark, sf01):
    tagged = fu.tag_log_events(with_log_time(spark.read.parquet(f"{sf01}/audit_log.parquet")))
    approx = {(r.tag, r.month): r.records_est for r in fu.approx_distinct_flagged_records(tagged).collect()}
    rows = []
    for t in fu.TAGS:
        rows += (
            tagged.filter(F.col(t) & F.col("log_ts").isNotNull())
            .groupBy(F.lit(t).alias("tag"), F.date_format("log_ts", "yyyy-MM").alias("month"))
            .agg(F.countDistinct("record").alias("n"))
            .collect()
        )
    exact = {(r.tag, r.month): r.n for r in rows}
    assert set(approx) == set(exact) and exact
    for k, n in exact.items():
        if n <= 100:
            assert approx[k] == n
        else:
            assert abs(approx[k] - n) <= 0.05 * n


def test_approx_distinct_large_group(spark):
    # A synthetic tag month with many distinct records checks the error bound above 100.
    rows = spark.range(50000).select(
        F.col("id").alias("log_id"),
        F.concat(F.lit("P"), (F.col("id") % 20000).cast("string")).alias("record"),
        F.lit(dt.datetime(2026, 1, 5)).cast("timestamp").alias("log_ts"),
        F.lit(True).alias("anchor"),
        *[F.lit(False).alias(t) for t in fu.TAGS[1:]],
    )
    est = fu.approx_distinct_flagged_records(rows).first().records_est
    assert abs(est - 20000) <= 0.05 * 20000


def test_followups_suppressed_by_withdrawal_and_completion(spark):
    # Made-up log entries for the test.
    rows = [
        (1, "2026-04-08 10:00", "Completed W4 Acute [IN-PERSON]", "", "R1"),
        (2, "2026-04-08 10:00", "Completed W4 Acute [IN-PERSON]", "", "R2"),
        (3, "2026-04-09 10:00", "Update record", "reason_for_withdrawal = '2'", "R2"),
        (4, "2026-05-09 10:00", "Completed W4 Acute IN-PERSON", "", "R3"),
        (5, "2026-01-01 10:00", "Completed W16 Follow-Up\n[REMOTE]", "", "R3"),
        (6, "2026-04-06 10:00", "Update record", "note:\nw4 acute in person", "R4"),
        (7, "", "Completed W4 Acute [IN-PERSON]", "", "R5"),
    ]
    df = spark.createDataFrame(rows, "log_id bigint, timestamp string, action string, details string, record string").withColumn(
        "username", F.lit("staff")
    )
    clock = StudyClock.parse("2026-06-30 12:00:00")
    flags = fu.record_flags(fu.tag_log_events(with_log_time(df)))
    got = {(r.record_id, r.follow_up_type): r.status for r in fu.upcoming_followups(flags, clock, 14).collect()}
    # R1: anchor 04-08 -> Week 12 due 06-03 (27 days ago, outside), Week 16 due 07-01 (+1).
    # R2 withdrew. R3: anchor 05-09 -> Week 12 due 07-04 (+4); its Week 16 was completed
    # before the anchor, which still counts. R4's anchor (04-06) is in the details, over a
    # line break -> Week 16 due 06-29 (-1). R5 has no log time.
    assert got == {
        ("R1", "Week 16"): "Due in 1 days",
        ("R3", "Week 12"): "Due in 4 days",
        ("R4", "Week 16"): "Overdue by 1 days",
    }
