"""Positions and running totals equal those of a plain sort."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from cohortlens.operators.numbering import with_running_total
from cohortlens.operators.oversight import work_list


def made_rows(n: int) -> list[tuple]:
    rng = random.Random(n)
    return [(rng.choice([0, 1, 1, 1, 2, 9]), rng.choice([None, "a", "B", "é", f"x{i}"]), i, rng.randint(-5, 50)) for i in range(n)]


@pytest.mark.parametrize("n", [0, 1, 700])
def test_equal_to_a_plain_sort(spark, n):
    rows = made_rows(n)
    df = spark.createDataFrame(rows, "k long, name string, id long, v long").repartition(6)
    order = [F.desc("k"), F.asc_nulls_last("name"), F.asc("id")]
    ranked = sorted(rows, key=lambda r: (-r[0], r[1] is None, (r[1] or "").encode(), r[2]))
    positions = {r.id: r.position for r in with_running_total(df, order).collect()}
    assert positions == {r[2]: i for i, r in enumerate(ranked, 1)}
    totals = {r.id: r.upto for r in with_running_total(df, order, F.col("v"), into="upto").collect()}
    assert totals == {r[2]: sum(x[3] for x in ranked[:i]) for i, r in enumerate(ranked, 1)}


def test_no_task_holds_a_whole_work_list(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # the list is small
    people = spark.range(5000).select(F.col("id").cast("string").alias("id"), (F.col("id") % 7).alias("behind"))
    listed = work_list("calls", people, "id", F.lit("call"), F.desc("behind"), "id")
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert "Window" not in listed._jdf.queryExecution().executedPlan().toString()
    assert listed.rdd.getNumPartitions() > 1
    by_place = [r.subject for r in sorted(listed.collect(), key=lambda r: r.position)]
    assert by_place == [str(i) for i in sorted(range(5000), key=lambda i: (-(i % 7), str(i)))]
