"""Enrollment and screening against the monthly plan.

The plan is a dimension table with one row per month. Days are joined to it on
their month, so each report day matches at most one plan row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT_PROTOCOL, StudyClock, StudyProtocol
from cohortlens.functions.numbers import percent_text, round_half_even
from cohortlens.functions.text import signed_int_text
from cohortlens.operators.enrollment import MONTH_ABBREVIATIONS, MONTH_NAMES
from cohortlens.operators.relational import day_spine

def plan_label(day: dt.date) -> str:
    """A month as the plan writes it: ``1-Jun-26``."""
    return f"1-{MONTH_ABBREVIATIONS[day.month - 1]}-{day.year % 100:02d}"


def target_for_month(spark: SparkSession, plan: DataFrame, clock: StudyClock) -> DataFrame:
    """This month's target and its weekly share; null when the plan has no row
    whose ``Date`` text is this month's label (no fallback)."""
    label = plan_label(clock.today)
    month = clock.today.replace(day=1)
    hit = plan.filter(F.col("date_text") == F.lit(label)).agg(F.first("target", ignorenulls=True).alias("target"))
    return hit.select(
        F.lit(month).alias("month"),
        F.col("target").cast("int").alias("target"),
        F.ceil(F.col("target") / F.lit(4.0)).cast("long").alias("weekly_target"),
    )


def plan_by_month(months: DataFrame, plan: DataFrame) -> DataFrame:
    """For each of ``months`` (column ``month``): the latest plan row up to it, as
    ``plan_month, target, total``; null before the first one."""
    known = plan.filter(F.col("month").isNotNull()).select("month", F.struct(F.col("month").alias("plan_month"), "target", "total").alias("row"))
    every = months.select("month", F.lit(None).cast(known.schema["row"].dataType).alias("row")).unionByName(known)
    one = every.groupBy("month").agg(F.max("row").alias("row"))
    # One row per month, so ordering them in one partition is cheap.
    latest = F.last("row", ignorenulls=True).over(Window.orderBy("month"))
    return one.select("month", latest.alias("row")).select("month", "row.*")


def asof_targets(days: DataFrame, plan: DataFrame, protocol: StudyProtocol = DEFAULT_PROTOCOL, day_col: str = "day") -> DataFrame:
    """Backward as-of lookup for every row of ``days``: the plan row of the
    day's month, else the latest earlier plan row, else the default target.
    Adds ``target, total, source`` (``month``, ``earlier`` or ``default``)."""
    month = F.trunc(F.col(day_col), "month")
    by_month = plan_by_month(days.select(month.alias("month")).distinct(), plan).alias("p")
    joined = days.join(by_month, month == F.col("p.month"), "left")
    return joined.select(
        *[F.col(c) for c in days.columns],
        F.coalesce(F.col("p.target"), F.lit(protocol.default_target)).cast("int").alias("target"),
        F.coalesce(F.col("p.total"), F.lit(protocol.default_total)).cast("int").alias("total"),
        F.when(F.col("p.plan_month").isNull(), F.lit("default"))
        .when(F.col("p.plan_month") == F.col("p.month"), F.lit("month"))
        .otherwise(F.lit("earlier"))
        .alias("source"),
    )


def target_asof_lookup(spark: SparkSession, plan: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """The as-of plan row for every day of ``[first_day, last_day]``."""
    return asof_targets(day_spine(spark, first_day, last_day), plan)


def _score(actual, goal):
    ratio = F.try_divide(actual.cast("double"), goal.cast("double")) * F.lit(100.0)
    pct = F.when(goal > 0, F.least(round_half_even(ratio, 1), F.lit(100.0))).otherwise(F.lit(0.0))
    return pct


def enrollment_progress(spark: SparkSession, stats: DataFrame, plan: DataFrame, clock: StudyClock) -> DataFrame:
    """Total enrolled against the cumulative target and this week's enrollments
    against ``ceil(Target / 4)`` of today's as-of plan row."""
    today = day_spine(spark, clock.today, clock.today)
    goals = asof_targets(today, plan).select(
        F.inline(
            F.array(
                F.struct(F.lit("total").alias("metric"), F.col("total").cast("long").alias("goal")),
                F.struct(F.lit("weekly").alias("metric"), F.ceil(F.col("target") / F.lit(4.0)).cast("long").alias("goal")),
            )
        )
    )
    actuals = stats.select(
        F.inline(
            F.array(
                F.struct(F.lit("total").alias("metric"), F.col("total_enrolled").alias("actual")),
                F.struct(F.lit("weekly").alias("metric"), F.col("weekly_enrolled").alias("actual")),
            )
        )
    )
    rows = actuals.join(goals, "metric")
    pct = _score(F.col("actual"), F.col("goal"))
    return rows.select(
        "metric",
        F.col("actual").cast("long").alias("actual"),
        F.col("goal").cast("long").alias("goal"),
        pct.alias("pct"),
        F.when(pct >= 80, "green").when(pct >= 50, "orange").otherwise("red").alias("band"),
        (F.col("actual") >= F.col("goal")).alias("goal_reached"),
        F.when(F.col("actual") >= F.col("goal"), F.lit(0)).otherwise(F.col("goal") - F.col("actual")).cast("long").alias("remaining"),
    )


def monthly_vs_target(plan: DataFrame, monthly: DataFrame, clock: StudyClock) -> DataFrame:
    """Each plan month up to this one with its target, enrollments by earliest
    date and percent of target (not capped). Months enrolled without a plan
    row do not appear."""
    this_month = clock.today.replace(day=1)
    months = plan.filter(F.col("month").isNotNull() & (F.col("month") <= F.lit(this_month))).select(
        F.date_format("month", "yyyy-MM").alias("month_key"), "month", "target"
    )
    joined = months.join(monthly.select(F.col("month").alias("month_key"), F.col("count").alias("actual")), "month_key", "left")
    actual = F.coalesce(F.col("actual"), F.lit(0)).cast("long")
    ratio = F.try_divide(actual.cast("double"), F.col("target").cast("double")) * F.lit(100.0)
    pct = round_half_even(ratio, 1)
    english_month = F.concat(
        F.element_at(F.array(*[F.lit(m) for m in MONTH_NAMES]), F.month("month")), F.lit(" "), F.year("month").cast("string")
    )
    return joined.select(
        "month_key",
        english_month.alias("Month"),
        F.col("target").cast("int").alias("Target"),
        actual.alias("Actual"),
        F.when(F.col("target") > 0, percent_text(ratio)).otherwise(F.lit("0%")).alias("Percent"),
        F.when((F.col("target") > 0) & (pct >= 80), "good").when((F.col("target") > 0) & (pct < 50), "poor").otherwise("").alias("flag"),
    )


def screening_vs_target(stats: DataFrame, plan: DataFrame, clock: StudyClock) -> DataFrame:
    """The weekly screening funnel against this month's weekly target, as five
    labelled rows; no fallback month."""
    label = plan_label(clock.today)
    # The funnel (one row) and this month's plan row are stacked and folded into
    # one row by a single aggregation, so no join is needed.
    funnel = stats.select(
        F.col("total_screenings").cast("long").alias("t"),
        F.col("eligible_count").cast("long").alias("e"),
        F.col("hispanic_count").cast("long").alias("h"),
        F.lit(None).cast("long").alias("w"),
    )
    weekly = plan.filter(F.col("date_text") == F.lit(label)).select(
        *[F.lit(None).cast("long").alias(c) for c in ("t", "e", "h")],
        F.ceil(F.col("target") / F.lit(4.0)).cast("long").alias("w"),
    )
    both = funnel.unionByName(weekly).agg(
        F.max("t").alias("total_screenings"),
        F.max("e").alias("eligible_count"),
        F.max("h").alias("hispanic_count"),
        F.first("w", ignorenulls=True).alias("weekly"),
    )
    def txt(c):
        return c.cast("long").cast("string")

    rows = F.array(
        _row(1, "Total Screenings (Past 7 Days)", txt(F.col("total_screenings"))),
        _row(2, "Eligible Participants", txt(F.col("eligible_count"))),
        _row(3, "Eligible Hispanic Participants", txt(F.col("hispanic_count"))),
        _row(4, "Weekly Target (Monthly/4)", F.coalesce(txt(F.col("weekly")), F.lit("N/A"))),
        _row(5, "vs Target", F.coalesce(signed_int_text(F.col("eligible_count") - F.col("weekly")), F.lit("N/A"))),
    )
    return both.select(F.inline(rows)).select(F.col("position").cast("int"), "Metric", "Count")



def _row(position: int, metric: str, count):
    return F.struct(F.lit(position).alias("position"), F.lit(metric).alias("Metric"), count.alias("Count"))
