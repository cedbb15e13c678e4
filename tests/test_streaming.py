"""Streams equal the batch result however rows are split, delayed or restarted."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from cohortlens.operators import gamified
from cohortlens.sources.gameplay import normalize_gameplay
from cohortlens.streaming import audit_dedup, gameplay_counts


def _land(df, folder, name):
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def test_weekly_max_stream_matches_batch_with_restart_and_late_rows(spark, sf01):
    raw = spark.read.parquet(f"{sf01}/gameplay_log.parquet")
    expected = gamified.max_session_per_week(gamified.gameplay_rows(normalize_gameplay(raw)))
    base = tempfile.mkdtemp(prefix="stream-")
    landing, table, ckpt = (os.path.join(base, p) for p in ("landing", "table", "checkpoint"))
    os.makedirs(landing)
    # Three landings in sheet order, then a fourth holding rows held back from the first
    # (they arrive late, after their weeks were already counted).
    n = raw.agg(F.max("sheet_row")).first()[0]
    late = (F.col("sheet_row") % 7) == 0
    _land(raw.filter((F.col("sheet_row") <= n // 3) & ~late), landing, "part1")
    _land(raw.filter((F.col("sheet_row") > n // 3) & (F.col("sheet_row") <= 2 * n // 3)), landing, "part2")
    q = gameplay_counts.start_weekly_max_stream(spark, f"{landing}/*", table, ckpt, max_files_per_trigger=1)
    q.awaitTermination(600)
    # Restart from the checkpoint with more landed files.
    _land(raw.filter(F.col("sheet_row") > 2 * n // 3), landing, "part3")
    _land(raw.filter((F.col("sheet_row") <= n // 3) & late), landing, "part4")
    q = gameplay_counts.start_weekly_max_stream(spark, f"{landing}/*", table, ckpt, max_files_per_trigger=1)
    q.awaitTermination(600)
    got = gameplay_counts.read_weekly_max(spark, table)
    assert got.count() == expected.count() > 0
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_readers_open_few_folders_however_many_batches_there_are(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(gameplay_counts, "GROUP_BATCHES", 3)
    sink, best = str(tmp_path / "table"), {}
    write = gameplay_counts._write_batch(sink)
    for batch in [0, 1, 2, 3, 3, 4, 5, 6, 7, 8, 9, 9, 10]:  # two batches come again after a stop
        rows = [("a", 1.0, float(batch * 7 % 5)), (f"p{batch}", 2.0, 1.0)]
        write(spark.createDataFrame(rows, gameplay_counts.SINK_SCHEMA), batch)
        best |= {(i, w): max(n, best.get((i, w), 0)) for i, w, n in rows}
        table = gameplay_counts.read_weekly_max(spark, sink)
        if batch in (2, 3, 10):
            assert {(r.id, r.week): r.sess_cnt for r in table.collect()} == best
    assert len({os.path.dirname(f) for f in table.inputFiles()}) <= 3  # a base and two batches


def test_audit_dedup_stream_drops_repeats_across_batches_and_restarts(spark, odd_dir):
    raw = spark.read.parquet(f"{odd_dir}/audit_log.parquet")
    base = tempfile.mkdtemp(prefix="dedup-")
    landing, table, ckpt = (os.path.join(base, p) for p in ("landing", "table", "checkpoint"))
    os.makedirs(landing)
    _land(raw.filter(F.col("log_id") % 2 == 0), landing, "a")
    _land(raw.limit(200), landing, "b")
    q = audit_dedup.start_audit_dedup_stream(spark, f"{landing}/*", table, ckpt, max_files_per_trigger=1)
    q.awaitTermination(600)
    _land(raw, landing, "c")
    q = audit_dedup.start_audit_dedup_stream(spark, f"{landing}/*", table, ckpt, max_files_per_trigger=1)
    q.awaitTermination(600)
    got = audit_dedup.read_deduplicated(spark, table)
    assert got.count() == got.select("log_id").distinct().count() == raw.select("log_id").distinct().count()
    assert got.exceptAll(raw.dropDuplicates()).count() == 0


def test_streams_over_an_empty_landing_folder_give_empty_tables(spark):
    base = tempfile.mkdtemp(prefix="empty-")
    landing = os.path.join(base, "landing")
    os.makedirs(landing)
    q = gameplay_counts.start_weekly_max_stream(spark, f"{landing}/*", f"{base}/t1", f"{base}/c1")
    q.awaitTermination(300)
    assert gameplay_counts.read_weekly_max(spark, f"{base}/t1").count() == 0
    q = audit_dedup.start_audit_dedup_stream(spark, f"{landing}/*", f"{base}/t2", f"{base}/c2")
    q.awaitTermination(300)
    assert audit_dedup.read_deduplicated(spark, f"{base}/t2").count() == 0
