"""Take a table to all tasks in parts of bounded size, one pass after another."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.storage import shared_folder


def bounded_parts(rows: DataFrame, key: str, size: Column, most: int) -> Iterator[DataFrame]:
    """Divide ``rows`` by ``key`` into parts whose sizes sum to ``most`` at most; at least one part, maybe empty.

    Only a key that is larger by itself makes a larger part, of its own rows alone.
    """
    n = 1
    while True:
        part = F.pmod(F.xxhash64(key), F.lit(n))
        held = rows.groupBy(part.alias("part")).agg(F.sum(size).alias("size"), (F.min(F.xxhash64(key)) < F.max(F.xxhash64(key))).alias("mixed"))
        if held.where(F.col("mixed") & (F.col("size") > most)).isEmpty():
            break
        n *= 2
    numbers = [r.part for r in held.select("part").toLocalIterator()]
    return (rows.where(part == number) for number in numbers or [0])


def written_in_turn(spark: SparkSession, tables: Iterable[DataFrame]) -> DataFrame:
    """Write each table before the next one is asked for, and return them all together."""
    folder = f"{shared_folder(spark)}/passes-{uuid.uuid4().hex}"
    for number, table in enumerate(tables):
        table.write.parquet(f"{folder}/pass={number}")
    return spark.read.parquet(folder).drop("pass")
