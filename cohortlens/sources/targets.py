"""The monthly enrollment plan."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.sources.tables import require_columns


def scan_targets(raw: DataFrame) -> DataFrame:
    """``month`` (first of month, from ``d-MMM-yy``, year 20yy), ``target``,
    ``total``, ``minority``, ``hispanic``, plus the original ``Date`` text."""
    require_columns(raw, ("Date", "Target", "Total", "Minority", "Hispanic"), "enrollment targets")
    return raw.select(
        F.trunc(F.try_to_date(F.col("Date"), "d-MMM-yy"), "month").alias("month"),
        F.col("Target").cast("int").alias("target"),
        F.col("Total").cast("int").alias("total"),
        F.col("Minority").cast("int").alias("minority"),
        F.col("Hispanic").cast("int").alias("hispanic"),
        F.col("Date").alias("date_text"),
    )
