"""Jobs that run again, empty reports and damaged payloads. All payloads are made up."""

from __future__ import annotations

import base64
import datetime as dt
import json

from pyspark.sql import functions as F

from cohortlens import cli
from cohortlens.config import StudyClock
from cohortlens.operators import targets
from cohortlens.plans import publish, streams
from cohortlens.sources import audit
from cohortlens.sources.portal import unpack_embedded_csv
from cohortlens.sources.targets import scan_targets

DAY = StudyClock.parse("2026-01-05 12:00:00")


def test_an_empty_rerun_empties_its_date_only(spark, tmp_path):
    path = str(tmp_path / "report")
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "n int, s string")
    read = lambda: sorted((r.as_of_date.isoformat(), r.n) for r in publish.read_report(spark, path).collect())
    assert publish.publish_report(rows.limit(0), path, DAY) == 0
    assert publish.read_report(spark, path).columns == ["n", "s", "as_of_date"] and read() == []
    publish.publish_report(rows, path, DAY)
    publish.publish_report(rows, path, StudyClock.parse("2026-01-06 12:00:00"))
    assert publish.publish_report(rows.where("n > 5"), path, DAY) == 0
    assert read() == [("2026-01-06", 1), ("2026-01-06", 2)]


def test_failures_are_recorded_whole(spark, tmp_path):
    def fails(shared):
        raise ValueError("x" * 5000)

    status = publish.publish_reports(spark, "nowhere", str(tmp_path / "out"), DAY, {"broken": fails}).first()
    assert status.status == "failed" and status.error.endswith("x" * 5000)


def payload(content: bytes) -> str:
    return json.dumps({"components": [{"effects": {"download": {"content": base64.b64encode(content).decode(), "filename": "s.csv"}}}]})


def test_damaged_payloads_do_not_stop_the_others(spark):
    head = b"subject_id,session,start_time,end_time,score,finished,test_data\n"
    long = "y" * 200_000
    bodies = [
        payload(head + b"P1,1,2026-01-01 10:00:00,,1.5,1,[]\n"),
        payload(b"\xef\xbb\xbf" + head + f"P2,2,,,,,{long}\n".encode()),
        payload(head + b"P3\xff\xfe,1,,,,,\n"),
        payload(head + b"P4,1,,,,,\n") + " trailing",
        payload(head + b"P5,1,,,,,\n") + ", {}",
        "",
    ]
    rows, rejects = unpack_embedded_csv(spark.createDataFrame(list(enumerate(bodies)), "download_id bigint, body string"))
    assert [(r.subject_id, r.session, len(r.test_data)) for r in rows.orderBy("download_id").collect()] == [("P1", 1, 2), ("P2", 2, 200_000)]
    assert dict(rejects.collect()) == {2: "content is not UTF-8", 3: "body is not JSON", 4: "body is not JSON", 5: "body is not JSON"}


def test_streams_go_on_from_their_folder(spark, sf001, tmp_path):
    for job in (streams.gameplay_stream_weekly_counts, streams.audit_log_stream_dedup):
        folder = str(tmp_path / job.__name__)
        first = sorted(map(str, job(spark, sf001, folder).collect()))
        files = {p for p in (tmp_path / job.__name__ / "table").rglob("*.parquet")}
        assert sorted(map(str, job(spark, sf001, folder).collect())) == first and first
        assert {p for p in (tmp_path / job.__name__ / "table").rglob("*.parquet")} == files


def test_a_crowded_date_is_written_by_several_tasks(spark, tmp_path):
    rows = spark.range(60_000).select(
        F.col("id").alias("log_id"), F.lit("2026-01-02 10:00").alias("timestamp"), F.lit("u").alias("username"),
        F.sha2(F.col("id").cast("string"), 512).alias("action"), F.lit("").alias("details"), F.lit("P").alias("record"),
    )
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.set(size, "512k")
    try:
        audit.merge_audit_log(spark, rows, str(tmp_path / "log"))
    finally:
        spark.conf.unset(size)
    assert len(list((tmp_path / "log" / "log_date=2026-01-02").glob("*.parquet"))) > 1
    audit.merge_audit_log(spark, rows, str(tmp_path / "log"))
    assert audit.read_log_table(spark, str(tmp_path / "log")).count() == 60_000


def test_days_before_between_and_after_plan_months(spark):
    raw = spark.createDataFrame([("1-Feb-26", 5, 5, 0, 0), ("1-May-26", 9, 14, 0, 0)], "Date string, Target int, Total int, Minority int, Hispanic int")
    days = [dt.date(2026, 1, 31), dt.date(2026, 2, 1), dt.date(2026, 4, 30), dt.date(2026, 5, 31), dt.date(2027, 3, 1)]
    found = targets.asof_targets(spark.createDataFrame([(d,) for d in days], "day date"), scan_targets(raw))
    assert [(r.target, r.source) for r in found.orderBy("day").collect()] == [(15, "default"), (5, "month"), (5, "earlier"), (9, "month"), (9, "earlier")]
    assert "NestedLoop" not in found._jdf.queryExecution().toString()


def test_the_command_line_uses_today(monkeypatch):
    seen = []
    monkeypatch.setitem(cli.SINGLE_REPORTS, "session_compliance", lambda spark, data, clock: seen.append(clock) or _Sink())
    cli.main(["report", "session_compliance", "--data", "d", "--out", "o"], spark=object())
    assert abs(seen[0].as_of_utc - dt.datetime.now(dt.timezone.utc)) < dt.timedelta(minutes=5)


class _Sink:
    """Stands in for a report that is written somewhere."""

    write = property(lambda self: self)
    mode = parquet = lambda self, *_: self
