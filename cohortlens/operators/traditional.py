"""Traditional arm compliance.

Traditional-arm participants log sessions in a web portal. Progress is
measured from each participant's first session start, and every logged
session row counts (repeats included), unlike the gamified arm.

Scale notes: one ``groupBy(subject)`` computes the first start and the
session count together (partial aggregation), so a flooding subject is
combined map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT_PROTOCOL, MICROS_PER_WEEK, StudyClock, StudyProtocol
from cohortlens.functions.numbers import round_half_even
from cohortlens.functions.times import utc_date
from cohortlens.operators.accounts import traditional_account_ok


def real_sessions(typed: DataFrame, protocol: StudyProtocol = DEFAULT_PROTOCOL) -> DataFrame:
    """Typed session rows of real subjects (test accounts removed, null IDs kept)."""
    return typed.filter(traditional_account_ok(F.col("subject_id"), protocol.traditional_exclude_pattern))


def session_compliance(typed: DataFrame, clock: StudyClock, protocol: StudyProtocol = DEFAULT_PROTOCOL) -> DataFrame:
    """Per active subject: weeks since first start (unrounded ``w``, kept when
    ``w <= traditional_active_weeks``; future starts stay), sessions logged,
    sessions expected ``min(round(w * spw), spw * weeks)``, how far behind and
    a status line. ``weeks_from_start`` is rounded to 2 places last."""
    spw = protocol.sessions_per_week
    cap = float(spw * protocol.study_weeks)
    per_subject = (
        real_sessions(typed, protocol)
        .groupBy(F.col("subject_id").alias("id"))
        .agg(F.min("start_ts").alias("first_start"), F.count("session").alias("total_sessions"))
        .filter(F.col("first_start").isNotNull())
    )
    w = clock.micros_since(F.col("first_start")).cast("double") / F.lit(float(MICROS_PER_WEEK))
    scored = per_subject.select(
        "id",
        w.alias("w"),
        F.col("total_sessions").cast("long").alias("total_sessions"),
        "first_start",
    ).filter(F.col("w") <= F.lit(protocol.traditional_active_weeks))
    expected = F.least(round_half_even(F.col("w") * F.lit(float(spw)), 0), F.lit(cap)).cast("long")
    out = scored.select(
        "id",
        F.least(F.ceil(F.col("w")), F.lit(protocol.study_weeks)).cast("long").alias("current_week"),
        round_half_even(F.col("w"), 2).alias("weeks_from_start"),
        "total_sessions",
        expected.alias("expected_sessions"),
        F.date_format(utc_date(F.col("first_start")), "yyyy-MM-dd").alias("start_date"),
    ).withColumn("sessions_behind", F.col("expected_sessions") - F.col("total_sessions"))
    return out.select(
        "id",
        "current_week",
        "weeks_from_start",
        "total_sessions",
        "expected_sessions",
        "sessions_behind",
        "start_date",
        F.when(F.col("sessions_behind") > 0, F.concat(F.lit("Behind by "), F.col("sessions_behind").cast("string")))
        .otherwise(F.lit("On Track"))
        .alias("status"),
    )
