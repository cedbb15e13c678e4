"""Command line: run the daily rebuild or write one report.

    python -m cohortlens publish --data /landed --out /reports --as-of "2026-06-30 12:00:00"
    python -m cohortlens report session_compliance --data /landed --out /reports/session_compliance

On a cluster, submit ``cohortlens/__main__.py`` with the package shipped
through ``--py-files``. The session comes from
``SparkSession.builder.getOrCreate()``, so cluster settings are whatever the
submission provides.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from cohortlens.config import StudyClock
from cohortlens.plans import compliance, documents, followups, publish, records, targets

# Reports a user can write one at a time; each takes (spark, data_dir, clock).
SINGLE_REPORTS = {
    "eligible_participants": records.eligible_participants,
    "weekly_screening_stats": records.weekly_screening_stats,
    "enrollment_stats": records.enrollment_stats,
    "demographic_profile": records.demographic_profile,
    "demographic_summary": records.demographic_summary,
    "weekly_compliance": compliance.weekly_compliance,
    "participant_summary": compliance.participant_summary,
    "gamified_status": compliance.gamified_status,
    "session_compliance": compliance.session_compliance,
    "behind_all_arms": compliance.behind_all_arms,
    "upcoming_followups": followups.upcoming_followups,
    "recent_responses": documents.recent_responses,
    "appointment_schedule": documents.appointment_schedule,
    "enrollment_progress": targets.enrollment_progress,
    "monthly_vs_target": targets.monthly_vs_target,
    "screening_vs_target": targets.screening_vs_target,
}


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="cohortlens", description=__doc__.split("\n")[0])
    sub = p.add_subparsers(dest="command", required=True)
    pub = sub.add_parser("publish", help="compute every dashboard report for one date")
    one = sub.add_parser("report", help="write one report as Parquet")
    one.add_argument("name", choices=sorted(SINGLE_REPORTS))
    for s in (pub, one):
        s.add_argument("--data", required=True, help="folder of landed Parquet tables")
        s.add_argument("--out", required=True, help="output folder")
        s.add_argument("--as-of", default=None, help="evaluation instant, yyyy-MM-dd HH:mm:ss UTC; now if left out")
    pub.add_argument("--parallelism", type=int, default=4, help="reports submitted at once")
    return p


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command; returns the process exit code."""
    args = _parser().parse_args(argv)
    spark = spark or SparkSession.builder.appName("cohortlens").getOrCreate()
    clock = StudyClock.parse(args.as_of or f"{datetime.now(timezone.utc):%Y-%m-%d %H:%M:%S}")
    if args.command == "publish":
        status = publish.publish_reports(spark, args.data, args.out, clock, parallelism=args.parallelism)
        failed = status.filter("status = 'failed'").count()
        return 1 if failed else 0
    SINGLE_REPORTS[args.name](spark, args.data, clock).write.mode("overwrite").parquet(args.out)
    return 0
