"""Small relational helpers shared by the operators."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def day_spine(spark: SparkSession, first: dt.date, last: dt.date, name: str = "day") -> DataFrame:
    """One row per calendar day from ``first`` to ``last`` inclusive."""
    return spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias(name))

