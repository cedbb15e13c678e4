"""Physical plans stay JVM-side, prune columns and never funnel fact rows
through one unpartitioned window."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from cohortlens.plans import compliance, documents, followups, records, targets

REPORTS = {
    "session_compliance": compliance.session_compliance,
    "weekly_compliance": compliance.weekly_compliance,
    "participant_summary": compliance.participant_summary,
    "gamified_status": compliance.gamified_status,
    "compliance_counters": compliance.compliance_counters,
    "eligible_participants": records.eligible_participants,
    "weekly_screening_stats": records.weekly_screening_stats,
    "screening_history": records.screening_history,
    "enrollment_stats": records.enrollment_stats,
    "demographic_profile": records.demographic_profile,
    "category_frequencies": records.category_frequencies,
    "upcoming_followups": followups.upcoming_followups,
    "distinct_flagged_records": followups.distinct_flagged_records,
    "approx_distinct_flagged_records": followups.approx_distinct_flagged_records,
    "appointment_schedule": documents.appointment_schedule,
    "recent_responses": documents.recent_responses,
    "enrollment_progress": targets.enrollment_progress,
    "monthly_vs_target": targets.monthly_vs_target,
}

# Fixed dimension tables that may be ordered in a single partition.
BOUNDED = ("enrollment_targets", "data_dictionary")


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_report_plan_shape(spark, sf001, name):
    plan = _plan(REPORTS[name](spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan
    # Every Parquet scan reads a pruned schema, never more than the report needs.
    for schema in re.findall(r"ReadSchema: struct<([^>]*(?:<[^>]*>[^>]*)*)>", plan):
        assert schema.count(":") < 30, f"wide scan: {schema[:200]}"
    for block in plan.split("\n\n"):
        head = block.lstrip().split("\n")[0]
        if not (head.startswith("(") and "Window" in head):
            continue
        args = next((ln for ln in block.split("\n") if ln.startswith("Arguments:")), "")
        unpartitioned = args.startswith("Arguments: [], ") or re.search(r"windowspecdefinition\([^,()]+ (ASC|DESC)", args)
        assert not unpartitioned or any(t in plan for t in BOUNDED), f"unpartitioned window: {args[:200]}"


def test_scan_prunes_to_the_columns_used(spark, sf001):
    plan = _plan(compliance.session_compliance(spark, sf001))
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", plan)
    assert schemas and all("test_data" not in s and "score" not in s for s in schemas)


def test_counters_scan_the_games_once(spark, sf001):
    assert len(re.findall(r"^\(\d+\) Scan parquet", _plan(compliance.compliance_counters(spark, sf001)), re.M)) == 1


def test_audit_window_bound_reaches_the_scan(spark, sf001):
    plan = _plan(followups.upcoming_followups(spark, sf001))
    assert "GreaterThanOrEqual(timestamp," in plan


def test_log_table_merge_prunes_partitions_at_run_time(spark, sf001, tmp_path):
    from pyspark.sql import functions as F

    from cohortlens.sources import audit

    raw = spark.read.parquet(f"{sf001}/audit_log.parquet")
    path = str(tmp_path / "log")
    audit.merge_audit_log(spark, raw, path)
    one_day = audit.log_table_rows(raw.filter(F.col("timestamp").startswith("2026-06")))
    plan = _plan(audit.touched_log_keys(spark, one_day, path))
    assert "dynamicpruningexpression" in plan


@pytest.mark.parametrize("name", ["weekly_compliance", "gamified_status", "session_compliance"])
def test_single_exchange_reports(spark, sf001, name):
    fn = {
        "weekly_compliance": compliance.weekly_compliance,
        "gamified_status": compliance.gamified_status,
        "session_compliance": compliance.session_compliance,
    }[name]
    tree = _plan(fn(spark, sf001)).split("\n\n")[0]
    assert tree.count("Exchange") == 1, tree
