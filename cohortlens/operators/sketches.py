"""Distinct records per follow-up tag from stored sketches, so that no range of days needs the log again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators.followups import tagged_days
from cohortlens.sources import versions


def merge_daily_sketches(spark: SparkSession, tagged: DataFrame, table_path: str, lg_k: int = 14) -> DataFrame:
    """Add tagged log entries to the table of sketches at ``table_path`` and return it.

    The table has ``tag, day, month`` and a sketch of the records with that tag on that
    day, in parts by month; only the months of the new entries are rewritten. Sketches
    are merged, so entries that come again change nothing and late ones are counted.
    """
    days = tagged_days(tagged).withColumn("month", F.date_format("day", "yyyy-MM"))
    new = days.groupBy("tag", "day", "month").agg(F.hll_sketch_agg("record", lg_k).alias("records")).checkpoint()
    folders = versions.current_folders(spark, table_path)
    if months := [f"month={r.month}" for r in new.select("month").distinct().collect()]:
        known = versions.read_folders(spark, table_path, [folders[m] for m in months if m in folders], new.schema)
        merged = known.unionByName(new).groupBy("tag", "day", "month").agg(F.hll_union_agg("records").alias("records"))
        version = versions.new_version()
        merged.repartition("month").write.partitionBy("month").parquet(f"{table_path}/version={version}")
        versions.switch(spark, table_path, version, months)
        folders = versions.current_folders(spark, table_path)
    return versions.read_folders(spark, table_path, folders.values(), new.schema)


def trailing_weeks(sketches: DataFrame, weeks: int = 4) -> DataFrame:
    """``tag, week_end, records_est``: distinct records in the ``weeks`` weeks up to each Sunday."""
    sunday = F.next_day(F.date_sub("day", 1), "Sunday")
    ends = F.transform(F.sequence(F.lit(0), F.lit(weeks - 1)), lambda k: F.date_add(sunday, k * 7))
    each = sketches.select("tag", "records", F.explode(ends).alias("week_end"))
    return each.groupBy("tag", "week_end").agg(F.hll_sketch_estimate(F.hll_union_agg("records")).cast("double").alias("records_est"))
