"""Session-portal jobs: typed ingest, payload unpacking and CSV save/reload."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.plans.context import prepare, run_folder
from cohortlens.sources import inference, portal
from cohortlens.sources.tables import read_table


def ingest_portal_sessions(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Validate and type the session export, write it, and return the written table."""
    prepare(spark)
    typed = portal.ingest_portal_sessions(read_table(spark, data_dir, "portal_sessions"))
    path = out_path or run_folder(spark, "typed_sessions")
    portal.write_typed_sessions(typed, path)
    return spark.read.parquet(path)


def _unpacked(spark: SparkSession, data_dir: str):
    prepare(spark)
    return portal.unpack_embedded_csv(read_table(spark, data_dir, "portal_downloads"))


def unpack_embedded_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session rows decoded from download payloads."""
    return _unpacked(spark, data_dir)[0]


def embedded_csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Download payloads that could not be decoded, with the reason."""
    return _unpacked(spark, data_dir)[1]


def scan_csv_export(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Read the CSVs in the download payloads without a declared schema: write their records
    as a table with inferred column types, and return the types."""
    records = portal.embedded_records(read_table(prepare(spark), data_dir, "portal_downloads"))
    types = inference.column_types(records)
    inference.typed_records(records, types, keep=("download_id",)).write.parquet(out_path or run_folder(spark, "csv_exports"))
    return types


def csv_round_trip(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the session table as headed CSV and read it back with declared types."""
    prepare(spark)
    sessions = read_table(spark, data_dir, "portal_sessions")
    path = out_path or run_folder(spark, "sessions_csv")
    portal.write_sessions_csv(sessions, path)
    return portal.read_sessions_csv(spark, path)
