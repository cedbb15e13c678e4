"""The log-table upsert: one row per log entry, reruns add nothing."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from cohortlens.sources import audit


def test_upsert_is_idempotent_and_partitioned(spark, odd_dir):
    raw = spark.read.parquet(f"{odd_dir}/audit_log.parquet")
    path = os.path.join(tempfile.mkdtemp(prefix="logtable-"), "table")
    audit.merge_audit_log(spark, raw.filter(F.col("log_id") < 5000), path)
    audit.merge_audit_log(spark, raw, path)
    first = audit.read_log_table(spark, path)
    n_keys = raw.select("log_id").distinct().count()
    assert first.count() == n_keys
    audit.merge_audit_log(spark, raw, path)
    again = audit.read_log_table(spark, path)
    assert again.count() == n_keys
    assert any(p.startswith("log_date=") for p in os.listdir(path))
    untimed = set()
    for r in raw.select("log_id", "timestamp").distinct().collect():
        try:
            dt.datetime.strptime((r.timestamp or "")[:16], "%Y-%m-%d %H:%M")
        except ValueError:
            untimed.add(r.log_id)
    assert again.filter(F.col("log_ts").isNull()).count() == len(untimed)
