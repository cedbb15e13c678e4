"""Stored sketches against exact counts of the same days."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from cohortlens.operators.followups import tagged_days
from cohortlens.operators.sketches import merge_daily_sketches, trailing_weeks
from cohortlens.plans import followups
from cohortlens.sources import versions


def test_trailing_weeks_are_near_the_exact_counts(spark, sf01, tmp_path):
    exact = defaultdict(set)
    for r in tagged_days(followups.tag_log_events(spark, sf01)).collect():
        sunday = r.day + dt.timedelta(days=(6 - r.day.weekday()) % 7)
        for k in range(4):
            exact[r.tag, sunday + dt.timedelta(days=7 * k)].add(r.record)
    got = {(r.tag, r.week_end): r.records_est for r in followups.flagged_records_four_weeks(spark, sf01, str(tmp_path)).collect()}
    assert got.keys() == exact.keys() and len(got) > 100
    assert all(abs(got[k] - len(v)) <= 0.05 * len(v) for k, v in exact.items())


def test_a_new_day_rewrites_its_month_only(spark, tmp_path):
    schema = "record string, log_ts timestamp, anchor boolean, withdrawal boolean, done_w12 boolean, done_w16 boolean, done_w28 boolean"
    entry = lambda record, *day: (record, dt.datetime(*day, 12), True, False, False, False, False)
    table = str(tmp_path)
    merge_daily_sketches(spark, spark.createDataFrame([entry("a", 2026, 1, 5), entry("b", 2026, 2, 3)], schema), table)
    before = versions.current_folders(spark, table)
    new = [entry("a", 2026, 2, 3), entry("b", 2026, 2, 3), entry("c", 2026, 2, 4)]
    merged = merge_daily_sketches(spark, spark.createDataFrame(new, schema), table)
    after = versions.current_folders(spark, table)
    assert after["month=2026-01"] == before["month=2026-01"] and after["month=2026-02"] != before["month=2026-02"] and len(after) == 2
    assert {(r.week_end.isoformat(), r.records_est) for r in trailing_weeks(merged, weeks=1).collect()} == {("2026-01-11", 1.0), ("2026-02-08", 3.0)}
