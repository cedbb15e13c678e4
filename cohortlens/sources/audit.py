"""The record system's audit log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.config import StudyClock
from cohortlens.functions.times import log_minute_time, utc_date
from cohortlens.sources.tables import require_columns

AUDIT_TEXT_FIELDS = ("timestamp", "username", "action", "details", "record")


def with_log_time(raw: DataFrame) -> DataFrame:
    """Adds ``log_ts``: the first 16 characters of ``timestamp`` as
    ``yyyy-MM-dd HH:mm`` in UTC; other values give null."""
    require_columns(raw, ("log_id",) + AUDIT_TEXT_FIELDS, "audit log")
    return raw.withColumn("log_ts", log_minute_time(F.col("timestamp")))


def log_window_start(clock: StudyClock, lookback_days: int) -> dt.datetime:
    """The first instant of the look-back window."""
    return clock.as_of_utc - dt.timedelta(days=lookback_days)


def in_log_window(clock: StudyClock, lookback_days: int):
    """Predicate: log time at or after ``as_of - lookback_days``, no upper bound.

    Parsed log times come only from text starting ``yyyy-MM-dd HH:mm``, whose
    text order is time order, so the same bound on the raw ``timestamp`` text
    is implied by the exact test. Spark pushes that text bound into the
    Parquet scan, where row-group statistics skip old parts of the log.
    """
    start_dt = log_window_start(clock, lookback_days)
    start = int((start_dt - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)).total_seconds()) * 1_000_000
    text_bound = start_dt.strftime("%Y-%m-%d %H:%M")
    return (F.col("timestamp") >= F.lit(text_bound)) & (F.unix_micros(F.col("log_ts")) >= F.lit(start))


def scan_audit_log(raw: DataFrame, clock: StudyClock, lookback_days: int = 200) -> DataFrame:
    """Log rows of the look-back window: ``log_id``, the five text fields with
    null as ``''``, and ``log_ts``. Repeated entries are kept."""
    logged = with_log_time(raw)
    return logged.filter(in_log_window(clock, lookback_days)).select(
        F.col("log_id").cast("long").alias("log_id"),
        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in AUDIT_TEXT_FIELDS],
        F.col("log_ts"),
    )


def audit_trail(raw: DataFrame, records: DataFrame | None = None, begin: dt.datetime | None = None, end: dt.datetime | None = None) -> DataFrame:
    """Log rows of chosen records (a frame with ``record_id``) with a log time in
    ``[begin, end]`` UTC, in the columns of :func:`scan_audit_log`; what is left out
    does not limit. Repeated entries are kept and rows without a log time drop."""
    logged = with_log_time(raw).filter(F.col("log_ts").isNotNull())
    micros = lambda t: F.lit(int(t.replace(tzinfo=dt.timezone.utc).timestamp()) * 1_000_000)
    # The same bounds on the raw text reach the Parquet scan.
    if begin is not None:
        logged = logged.filter((F.col("timestamp") >= f"{begin:%Y-%m-%d %H:%M}") & (F.unix_micros("log_ts") >= micros(begin)))
    if end is not None:
        logged = logged.filter((F.col("timestamp") < f"{end:%Y-%m-%d %H:%M}~") & (F.unix_micros("log_ts") <= micros(end)))
    if records is not None:
        logged = logged.join(records.select(F.col("record_id").alias("record")).distinct(), "record", "left_semi")
    texts = [F.coalesce(F.col(c), F.lit("")).alias(c) for c in AUDIT_TEXT_FIELDS]
    return logged.select(F.col("log_id").cast("long").alias("log_id"), *texts, "log_ts")


LOG_TABLE_COLUMNS = ("log_id", "log_ts", "log_date", "username", "ip", "action", "details", "record")
LOG_TABLE_SCHEMA = (
    "log_id bigint, log_ts timestamp, username string, ip string, action string, details string, record string, log_date date"
)


def log_table_rows(raw: DataFrame) -> DataFrame:
    """Audit-log rows shaped for the log table, one per ``log_id``."""
    logged = with_log_time(raw)
    ip = F.col("ip") if "ip" in raw.columns else F.lit(None).cast("string")
    return logged.select(
        F.col("log_id").cast("long").alias("log_id"),
        "log_ts",
        utc_date(F.col("log_ts")).alias("log_date"),
        "username",
        ip.alias("ip"),
        "action",
        "details",
        "record",
    ).dropDuplicates(["log_id"])


def log_dates(raw: DataFrame) -> DataFrame:
    """The distinct ``log_date`` values of an export."""
    return with_log_time(raw).select(utc_date(F.col("log_ts")).alias("log_date")).distinct()


def touched_log_keys(spark: SparkSession, incoming: DataFrame, table_path: str) -> DataFrame:
    """``log_date, log_id`` of the table entries on the dates ``incoming`` covers.

    Plain equality on the partition column lets Spark prune the table to the
    incoming dates at run time; undated entries live in the null partition.
    """
    existing = read_log_table(spark, table_path).select("log_date", "log_id")
    dates = incoming.filter(F.col("log_date").isNotNull()).select(F.col("log_date").alias("d")).distinct()
    return existing.join(dates, existing["log_date"] == dates["d"], "left_semi").unionByName(
        existing.filter(F.col("log_date").isNull())
    )


def merge_audit_log(spark: SparkSession, raw: DataFrame, table_path: str) -> None:
    """Upsert landed audit-log rows into the log table at ``table_path``,
    keyed on ``log_id`` and partitioned by ``log_date``.

    Entries with a given ``log_id`` are identical, so the upsert reduces to
    inserting the keys the table does not hold yet; merging the same export
    again inserts nothing. Only the table partitions whose dates occur in
    the incoming rows are read (dynamic partition pruning through the
    semi-join on ``log_date``), and new rows are appended as new files, so
    existing files are never rewritten while they are being read.
    """
    incoming = log_table_rows(raw)
    # Appending an empty frame creates the table when it does not exist yet and
    # changes nothing otherwise; reads then use the declared schema.
    incoming.limit(0).write.mode("append").partitionBy("log_date").parquet(table_path)
    touched = touched_log_keys(spark, log_dates(raw), table_path).select(F.col("log_date").alias("t_date"), F.col("log_id").alias("t_id"))
    incoming = incoming.join(
        touched, incoming["log_date"].eqNullSafe(touched["t_date"]) & (incoming["log_id"] == touched["t_id"]), "left_anti"
    )
    # Gathers each date in few files; a date with very many rows is split over several tasks.
    rows = incoming.select(*LOG_TABLE_COLUMNS).hint("rebalance", "log_date")
    rows.write.mode("append").partitionBy("log_date").parquet(table_path)


def read_log_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The log table with its declared schema."""
    return spark.read.schema(LOG_TABLE_SCHEMA).parquet(table_path).select(*LOG_TABLE_COLUMNS)
