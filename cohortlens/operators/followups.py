"""Follow-ups mined from the audit log.

A week-4 in-person visit (the anchor) schedules three follow-up milestones.
Withdrawals and completed milestones are found by pattern tags on the log
text. All tags are computed in one projection, untagged rows are dropped
before any shuffle, and one ``groupBy(record)`` yields the latest anchor,
the withdrawal flag and every completion flag together (no anti-joins).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.config import ANCHOR_PATTERN, DONE_PATTERNS, MILESTONES, WITHDRAWAL_PATTERN, StudyClock
from cohortlens.functions.text import matches
from cohortlens.functions.times import utc_date

TAGS = ("anchor", "withdrawal") + tuple(t for t, _, _ in DONE_PATTERNS)


def tag_columns():
    """The five tag booleans; action and details are matched separately."""
    action, details = F.col("action"), F.col("details")
    cols = [
        (matches(action, ANCHOR_PATTERN) | matches(details, ANCHOR_PATTERN)).alias("anchor"),
        (matches(action, WITHDRAWAL_PATTERN) | matches(details, WITHDRAWAL_PATTERN)).alias("withdrawal"),
    ]
    cols += [matches(action, pattern).alias(tag) for tag, _, pattern in DONE_PATTERNS]
    return cols


def tag_log_events(logged: DataFrame) -> DataFrame:
    """Log rows with a record, each with the five tag booleans (never null)."""
    return logged.filter(F.coalesce(F.col("record"), F.lit("")) != "").select(
        F.col("log_id").cast("long").alias("log_id"), "record", "log_ts", *tag_columns()
    )


def _any_tag():
    return F.col("anchor") | F.col("withdrawal") | F.col("done_w12") | F.col("done_w16") | F.col("done_w28")


def record_flags(tagged: DataFrame) -> DataFrame:
    """Per record of tagged rows: latest anchor (time and a log id carrying
    it), withdrawal and completion flags."""
    anchor_key = F.when(F.col("anchor") & F.col("log_ts").isNotNull(), F.struct("log_ts", "log_id"))
    return (
        tagged.filter(_any_tag())
        .groupBy(F.col("record").alias("record_id"))
        .agg(
            F.max(anchor_key).alias("a"),
            F.bool_or("withdrawal").alias("withdrawn"),
            *[F.bool_or(t).alias(t) for t, _, _ in DONE_PATTERNS],
        )
    )


def latest_anchor_event(flags: DataFrame) -> DataFrame:
    """Each record's most recent anchor: ``record_id, anchor_ts, anchor_date, log_id``."""
    return flags.filter(F.col("a").isNotNull()).select(
        "record_id",
        F.col("a.log_ts").alias("anchor_ts"),
        utc_date(F.col("a.log_ts")).alias("anchor_date"),
        F.col("a.log_id").alias("log_id"),
    )


def _milestone_array():
    """The milestones with their offsets and the tag that marks each one done."""
    done_tag = {label: tag for tag, label, _ in DONE_PATTERNS}
    return F.array(
        *[
            F.struct(F.lit(label).alias("follow_up_type"), F.lit(days).alias("offset"), F.lit(done_tag[label]).alias("tag"))
            for label, days in MILESTONES
        ]
    )


def expand_milestones(anchors: DataFrame) -> DataFrame:
    """Three milestones per anchored record with due dates from the anchor date."""
    return anchors.select("record_id", F.col("anchor_date").alias("w4_completion_date"), F.inline(_milestone_array())).select(
        "record_id",
        "follow_up_type",
        "w4_completion_date",
        F.date_add("w4_completion_date", F.col("offset")).alias("due_date"),
    )


def upcoming_followups(flags: DataFrame, clock: StudyClock, days_ahead: int = 14) -> DataFrame:
    """Milestones due within ``days_ahead`` days either side of today, for
    records not withdrawn and milestones not completed (logged before or
    after the anchor)."""
    live = flags.filter(F.col("a").isNotNull() & ~F.col("withdrawn"))
    expanded = live.select(
        "record_id",
        utc_date(F.col("a.log_ts")).alias("w4"),
        *[F.col(t) for t, _, _ in DONE_PATTERNS],
        F.inline(_milestone_array()),
    )
    done = F.lit(False)
    for tag, _, _ in DONE_PATTERNS:
        done = F.when(F.col("tag") == tag, F.col(tag)).otherwise(done)
    due = F.date_add("w4", F.col("offset"))
    days = F.datediff(due, F.lit(clock.today))
    out = expanded.filter(~done).select(
        "record_id", "follow_up_type", "w4", due.alias("due"), days.cast("int").alias("days_until_due")
    ).filter(F.abs(F.col("days_until_due")) <= days_ahead)
    n = F.col("days_until_due")
    return out.select(
        "record_id",
        "follow_up_type",
        F.date_format("w4", "yyyy-MM-dd").alias("w4_completion_date"),
        F.date_format("due", "yyyy-MM-dd").alias("due_date"),
        "days_until_due",
        F.when(n < 0, F.concat(F.lit("Overdue by "), (-n).cast("string"), F.lit(" days")))
        .when(n == 0, F.lit("Due Today"))
        .otherwise(F.concat(F.lit("Due in "), n.cast("string"), F.lit(" days")))
        .alias("status"),
    )


def send_text():
    """When to send a follow-up, from ``days_until_due``."""
    n = F.col("days_until_due")
    return (
        F.when(n < 0, F.concat(F.lit("Overdue by "), F.abs(n).cast("string"), F.lit(" days")))
        .when(n == 0, F.lit("Send Today"))
        .otherwise(F.concat(F.lit("Send in "), n.cast("string"), F.lit(" days")))
    )


def followup_card(upcoming: DataFrame) -> DataFrame:
    """Dashboard wording: who, which milestone, due day (``MM/dd``) and when to send."""
    return upcoming.select(
        F.col("record_id").alias("Participant"),
        F.col("follow_up_type").alias("Follow_Up"),
        F.date_format(F.to_date("due_date"), "MM/dd").alias("Due_Date"),
        send_text().alias("Status"),
    )


def distinct_flagged_records(spark: SparkSession, tagged: DataFrame) -> DataFrame:
    """Distinct records per tag (``0`` when none); repeats count once."""
    flags = tagged.filter(_any_tag()).groupBy("record").agg(*[F.bool_or(t).alias(t) for t in TAGS])
    counts = flags.agg(*[F.count_if(t).cast("long").alias(t) for t in TAGS])
    return counts.select(F.inline(F.array(*[F.struct(F.lit(t).alias("tag"), F.col(t).alias("records")) for t in TAGS])))


def tagged_days(tagged: DataFrame) -> DataFrame:
    """``tag, day, record``: one row for each tag of an entry that names a record and has a log time."""
    timed = tagged.filter(F.col("log_ts").isNotNull() & _any_tag())
    tags = F.filter(F.array(*[F.when(F.col(t), F.lit(t)) for t in TAGS]), lambda x: x.isNotNull())
    return timed.select(F.explode(tags).alias("tag"), utc_date(F.col("log_ts")).alias("day"), "record")


def approx_distinct_flagged_records(tagged: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct records per tag and log month over the whole log.

    Uses mergeable HLL sketches (``hll_sketch_agg``): below a few hundred
    distinct values the sketch holds exact coupons, above that the relative
    error is about 1.04 / sqrt(2^lg_k) (0.8% at the default).
    """
    long = tagged_days(tagged).withColumn("month", F.date_format("day", "yyyy-MM"))
    return long.groupBy("tag", "month").agg(F.hll_sketch_estimate(F.hll_sketch_agg("record", lg_k)).cast("double").alias("records_est"))
