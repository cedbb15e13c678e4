"""The command line writes reports and the daily rebuild."""

from __future__ import annotations

from cohortlens.cli import main
from cohortlens.plans.publish import read_report


def test_report_and_publish_commands(spark, sf001, tmp_path):
    out = str(tmp_path / "session_compliance")
    assert main(["report", "session_compliance", "--data", sf001, "--out", out, "--as-of", "2026-06-30 12:00:00"], spark) == 0
    assert spark.read.parquet(out).count() > 0
    root = str(tmp_path / "reports")
    assert main(["publish", "--data", sf001, "--out", root, "--parallelism", "2"], spark) == 0
    status = read_report(spark, f"{root}/_status")
    assert status.filter("status = 'ok'").count() == status.count() == 17
