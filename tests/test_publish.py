"""The daily rebuild: partitions per date, isolation of failures."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from cohortlens.config import StudyClock
from cohortlens.plans import compliance, records
from cohortlens.plans.publish import REPORTS, publish_reports, read_report, run_stamp, standalone


def _boom(spark, data_dir, clock):
    raise ValueError("source unavailable")


def test_publish_isolates_failures_and_replaces_only_its_date(spark, sf001):
    out = os.path.join(tempfile.mkdtemp(prefix="publish-"), "reports")
    day1 = StudyClock.parse("2026-06-29 12:00:00")
    day2 = StudyClock.parse("2026-06-30 12:00:00")
    reports = {
        "session_compliance": standalone(compliance.session_compliance),
        "demographic_summary": REPORTS["demographic_summary"],
        "broken": standalone(_boom),
    }
    publish_reports(spark, sf001, out, day1, reports)
    status = publish_reports(spark, sf001, out, day2, reports)
    rows = {r.report: r for r in status.collect()}
    assert rows["broken"].status == "failed" and rows["broken"].row_count is None and "source unavailable" in rows["broken"].error
    assert rows["session_compliance"].status == "ok" and rows["session_compliance"].row_count > 0
    assert rows["demographic_summary"].row_count == 2
    # Rerun day 2: day 1 stays, day 2 is replaced rather than appended.
    publish_reports(spark, sf001, out, day2, reports)
    table = read_report(spark, os.path.join(out, "demographic_summary"))
    counts = {r.as_of_date.isoformat(): r["count"] for r in table.groupBy("as_of_date").count().collect()}
    assert counts == {"2026-06-29": 2, "2026-06-30": 2}
    n = read_report(spark, os.path.join(out, "session_compliance")).filter(F.col("as_of_date") == "2026-06-30").count()
    assert n == rows["session_compliance"].row_count


def test_a_failed_rerun_leaves_the_earlier_report_readable(spark, tmp_path):
    day, out = StudyClock.parse("2026-06-30 12:00:00"), str(tmp_path)
    rows = spark.range(5)
    # Fails while rows are written, after the rerun has begun.
    broken = lambda s: rows.repartition(3).select(F.when(F.col("id") < 4, F.col("id")).otherwise(F.raise_error(F.lit("no such value")).cast("bigint")).alias("id"))
    states = []
    for report in (lambda s: rows, broken, lambda s: rows.limit(2)):
        status = publish_reports(spark, "nowhere", out, day, {"people": report}).first()
        states.append((status.status, status.row_count, read_report(spark, f"{out}/people").count()))
    assert states == [("ok", 5, 5), ("failed", None, 5), ("ok", 2, 2)]


def test_run_stamp_uses_site_zone_abbreviation():
    assert run_stamp(StudyClock.parse("2026-06-30 12:00:00")) == "2026-06-30 07:00 AM CDT"
    assert run_stamp(StudyClock.parse("2026-01-15 20:30:00")) == "2026-01-15 02:30 PM CST"


def test_shared_intermediates_give_the_standalone_results(spark, sf001):
    out = os.path.join(tempfile.mkdtemp(prefix="publish-"), "reports")
    clock = StudyClock.parse("2026-06-30 12:00:00")
    status = {r.report: r for r in publish_reports(spark, sf001, out, clock).collect()}
    assert all(r.status == "ok" for r in status.values()), {k: r.error for k, r in status.items() if r.status != "ok"}
    for name, fn in [("gamified_status", compliance.gamified_status), ("demographic_summary", records.demographic_summary), ("enrollment_stats", records.enrollment_stats)]:
        published = read_report(spark, os.path.join(out, name)).drop("as_of_date")
        direct = fn(spark, sf001, clock).select(*published.columns)
        assert published.exceptAll(direct).count() == 0 and direct.exceptAll(published).count() == 0
