"""Continuous jobs run to completion over a landed folder, and the log-table upsert."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.plans.context import prepare, run_folder
from cohortlens.sources import audit
from cohortlens.sources.tables import read_table, table_path
from cohortlens.streaming import audit_dedup, gameplay_counts


def _landed(data_dir: str, name: str) -> str:
    """Stream source for a landed table, a single Parquet file or a folder of part
    files. Streams read folders or patterns, so this is a pattern for that one name."""
    path = table_path(data_dir, name)
    return f"{path[:-1]}[{path[-1]}]"


def gameplay_stream_weekly_counts(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Run the weekly-maximum stream over the landed gameplay sheet until all
    available rows are processed; return the maintained table.

    ``folder`` holds the table and the stream's checkpoint. A run with the same
    folder goes on where the last one ended; without one, a new folder is used.
    """
    prepare(spark)
    folder = folder or run_folder(spark, "gameplay_weekly_max")
    query = gameplay_counts.start_weekly_max_stream(spark, _landed(data_dir, "gameplay_log"), f"{folder}/table", f"{folder}/checkpoint")
    query.awaitTermination()
    return gameplay_counts.read_weekly_max(spark, f"{folder}/table")


def audit_log_stream_dedup(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Run the de-duplicating audit-log stream over the landed log until all
    available rows are processed; return the log table. ``folder`` is as in
    :func:`gameplay_stream_weekly_counts`."""
    prepare(spark)
    folder = folder or run_folder(spark, "audit_dedup")
    query = audit_dedup.start_audit_dedup_stream(spark, _landed(data_dir, "audit_log"), f"{folder}/table", f"{folder}/checkpoint")
    query.awaitTermination()
    return audit_dedup.read_deduplicated(spark, f"{folder}/table")


def upsert_audit_log(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Merge the landed audit log into the log table (a new one unless
    ``table_path`` names an existing table) and return the table."""
    prepare(spark)
    path = table_path or f"{run_folder(spark, 'audit_log_table')}/table"
    audit.merge_audit_log(spark, read_table(spark, data_dir, "audit_log"), path)
    return audit.read_log_table(spark, path)
