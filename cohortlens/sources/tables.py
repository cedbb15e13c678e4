"""Reading landed tables by name and checking their schemas."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from cohortlens.sources.packaging import send_package


class SchemaError(ValueError):
    """A required input column is missing; raised while the plan is built."""


def table_path(data_dir: str, name: str) -> str:
    """Path of the landed table ``name`` under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` landed under ``data_dir``."""
    send_package(spark)
    return spark.read.parquet(table_path(data_dir, name))


def require_columns(df: DataFrame, columns: Iterable[str], what: str) -> None:
    """Fail before any row is read when ``df`` lacks one of ``columns``."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise SchemaError(f"{what} is missing required column(s): {', '.join(missing)}")
