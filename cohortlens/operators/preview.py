"""A quick look at a table: its first rows and its dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def preview_table(df: DataFrame, order_col: str, n: int = 6) -> DataFrame:
    """The ``n`` rows with the smallest ``order_col`` (a top-k, not a sort of
    the table), all columns unchanged, plus ``total_rows`` and ``total_cols``.
    The row count is taken when the preview is built."""
    total_rows = df.count()
    head = df.orderBy(F.col(order_col).asc_nulls_last()).limit(n)
    return head.withColumn("total_rows", F.lit(total_rows).cast("long")).withColumn("total_cols", F.lit(len(df.columns)).cast("int"))
