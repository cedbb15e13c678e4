"""Positions and running totals over whole tables, without sending a table through one task."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: The bits of a row number in Spark's increasing ids; the partition's number stands above them.
_ROW_BITS = 33


def with_running_total(df: DataFrame, order: list[Column], value: Column | None = None, into: str = "position") -> DataFrame:
    """Add the total of ``value`` over all rows up to each row in ``order``; without ``value``, the row's position from 1.

    The table is sorted by range over many partitions, and the totals of earlier
    partitions are added to those within each. Only one total per partition comes to
    Spark's driver. Rows that are equal in ``order`` lie in one partition, so ``order``
    should tell most rows apart. The sorted table is checkpointed, because partitions
    could fall differently when computed again.
    """
    placed = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("__at", F.monotonically_increasing_id())
    placed = placed.checkpoint().withColumn("__part", F.shiftright("__at", _ROW_BITS))
    if value is None:
        own, total = F.col("__at").bitwiseAND(F.lit((1 << _ROW_BITS) - 1)) + 1, F.count("*")
    else:
        own, total = F.sum(value).over(Window.partitionBy("__part").orderBy("__at")), F.sum(value)
    totals = placed.groupBy("__part").agg(total.alias("total")).orderBy("__part").collect()
    number = int if value is None or dict(placed.select(value.alias("v")).dtypes)["v"] != "double" else float
    before = accumulate((number(r.total or 0) for r in totals), initial=number(0))
    starts = [(r["__part"], start) for r, start in zip(totals, before, strict=False)]
    starts = df.sparkSession.createDataFrame(starts, f"__part bigint, __start {'bigint' if number is int else 'double'}")
    return placed.join(F.broadcast(starts), "__part").withColumn(into, F.col("__start") + own).drop("__part", "__at", "__start")
