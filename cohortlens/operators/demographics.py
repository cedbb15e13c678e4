"""Cohort demographics from the screening rows.

Race comes from each screening row; sex and age from the record's first
screening row and ethnicity from its first enrollment-event row (by export
position). The per-record lookups are ``groupBy(record_id)`` aggregates
joined back on ``record_id`` with at most one match, so rows never fan out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.config import AGE_BANDS, DEFAULT_PROTOCOL, ETHNICITY_LABELS, RACE_LABELS, SEX_LABELS, StudyClock, StudyProtocol
from cohortlens.functions.numbers import fixed1, percent_text
from cohortlens.functions.text import recode


def _text(df: DataFrame, name: str) -> Column:
    return F.col(name) if name in df.columns else F.lit(None).cast("string")


def race_label(df: DataFrame) -> Column:
    """The highest ticked ``raceid___N`` box wins; none ticked is ``Unknown``."""
    expr = None
    for n, label in sorted(RACE_LABELS, reverse=True):
        cond = F.coalesce(_text(df, f"raceid___{n}") == "1", F.lit(False))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit("Unknown"))


def demographic_profile(
    records: DataFrame, clock: StudyClock, protocol: StudyProtocol = DEFAULT_PROTOCOL, enrolled_ids: DataFrame | None = None
) -> DataFrame:
    """One row per screening row: ``export_pos, record_id, race, ethnicity, sex, age``.

    With ``enrolled_ids`` (a frame with ``record_id``) only that cohort is
    profiled, through a semi-join; ``None`` profiles everyone.
    """
    if enrolled_ids is not None:
        records = records.join(enrolled_ids.select("record_id").distinct(), "record_id", "left_semi")
    screening = records.filter(F.col("redcap_event_name") == protocol.screening_event)
    # One aggregation per record finds its first screening row and its first
    # enrollment-event row (rows sharing an export position are copies). Only
    # the codes and the parsed birth date are carried, so the buffers stay
    # primitive and this is a hash aggregation.
    event = F.col("redcap_event_name")
    first_screen = F.when(event == protocol.screening_event, F.col("export_pos"))
    first_enrol = F.when(event == protocol.enrollment_event, F.col("export_pos"))

    def code(c):
        return F.when(c == "1", F.lit(1)).when(c == "2", F.lit(2)).otherwise(F.lit(0))

    both_events = records.filter(event.isin(protocol.screening_event, protocol.enrollment_event))
    per_record = both_events.groupBy("record_id").agg(
        F.min_by(code(_text(records, "gender_identity")), first_screen).alias("sex_code"),
        F.min_by(F.try_to_date(F.substring(_text(records, "interview_age"), 1, 10), "yyyy-MM-dd"), first_screen).alias("birth"),
        F.min_by(code(_text(records, "demo_ethnicity")), first_enrol).alias("eth_code"),
    )
    age = F.floor(F.datediff(F.lit(clock.today), F.col("birth")) / F.lit(365.25)).cast("long")
    return (
        screening.select(F.col("export_pos").cast("long").alias("export_pos"), "record_id", race_label(screening).alias("race"))
        .join(per_record, "record_id", "left")
        .select(
            "export_pos",
            "record_id",
            "race",
            recode(F.col("eth_code").cast("string"), ETHNICITY_LABELS, "Unknown").alias("ethnicity"),
            recode(F.col("sex_code").cast("string"), SEX_LABELS, "Unknown").alias("sex"),
            age.alias("age"),
        )
    )


def age_summary(profile: DataFrame) -> DataFrame:
    """``n_ages, mean_age, sd_age`` (sample; null below two ages), ``min_age, max_age``."""
    return profile.agg(
        F.count("age").alias("n_ages"),
        F.avg("age").alias("mean_age"),
        F.stddev_samp("age").alias("sd_age"),
        F.min("age").alias("min_age"),
        F.max("age").alias("max_age"),
    ).select(
        F.col("n_ages").cast("long"),
        "mean_age",
        F.when(F.col("n_ages") >= 2, F.col("sd_age")).alias("sd_age"),
        F.col("min_age").cast("long"),
        F.col("max_age").cast("long"),
    )


def demographic_summary(profile: DataFrame) -> DataFrame:
    """``Metric, Value``: total participants and an age summary line; with
    no participants only the total, ``'0'``."""
    s = profile.agg(
        F.count(F.lit(1)).alias("n"),
        F.count("age").alias("n_ages"),
        F.avg("age").alias("mean"),
        F.stddev_samp("age").alias("sd"),
        F.min("age").alias("lo"),
        F.max("age").alias("hi"),
    )
    sd_text = F.when(F.col("n_ages") >= 2, fixed1(F.col("sd"))).otherwise(F.lit("NA"))
    age_line = F.when(
        F.col("n_ages") > 0,
        F.concat(
            fixed1(F.col("mean")),
            F.lit(" (SD="),
            sd_text,
            F.lit("), Range: "),
            F.col("lo").cast("string"),
            F.lit("-"),
            F.col("hi").cast("string"),
        ),
    ).otherwise(F.lit("No data"))
    rows = F.array(
        F.struct(F.lit("Total Participants").alias("Metric"), F.col("n").cast("string").alias("Value"), F.lit(True).alias("keep")),
        F.struct(F.lit("Age (years)").alias("Metric"), age_line.alias("Value"), (F.col("n") > 0).alias("keep")),
    )
    return s.select(F.inline(rows)).filter("keep").select("Metric", "Value")


# The labels each dimension can take: the protocol's recode maps (``Unknown`` is never counted).
DIMENSION_LABELS = {
    "sex": [label for _, label in SEX_LABELS],
    "race": [label for _, label in RACE_LABELS if label != "Unknown"],
    "ethnicity": [label for _, label in ETHNICITY_LABELS],
}


def _frequency_row(dimension: str, label: str, count: Column, n: Column, keep: Column) -> Column:
    pct = percent_text(F.try_divide(count * F.lit(100.0), n.cast("double")))
    return F.struct(
        F.lit(dimension).alias("dimension"),
        F.lit(label).alias("Category"),
        count.cast("long").alias("Count"),
        F.when(F.lit(label) == "No data", F.lit("")).otherwise(pct).alias("Percentage"),
        keep.alias("keep"),
    )


def category_frequencies(spark: SparkSession, profile: DataFrame, dimensions=("sex", "race", "ethnicity")) -> DataFrame:
    """``dimension, Category, Count, Percentage`` for each dimension, leaving
    out ``Unknown`` and null but dividing by all rows; a dimension with
    nothing left gives one ``('No data', 0, '')`` row.

    All counts come from one global aggregation (one ``count_if`` per label),
    so the profile is read once and only partial counts are exchanged.
    """
    aggs = [F.count(F.lit(1)).alias("n")]
    for d in dimensions:
        aggs += [F.count_if(F.col(d) == F.lit(label)).alias(f"{d}|{label}") for label in DIMENSION_LABELS[d]]
    counts = profile.agg(*aggs)
    n = F.col("n")
    rows = []
    for d in dimensions:
        cols = [F.col(f"`{d}|{label}`") for label in DIMENSION_LABELS[d]]
        rows += [_frequency_row(d, label, c, n, c > 0) for label, c in zip(DIMENSION_LABELS[d], cols)]
        left = F.greatest(*cols) if len(cols) > 1 else cols[0]
        rows.append(_frequency_row(d, "No data", F.lit(0), n, left == 0))
    return counts.select(F.inline(F.array(*rows))).filter("keep").drop("keep")


def age_band(age: Column) -> Column:
    """The age band label of an age, or null outside every band."""
    expr = None
    for label, lo, hi in AGE_BANDS:
        cond = (age >= lo) & (age < hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def age_histogram(spark: SparkSession, profile: DataFrame) -> DataFrame:
    """Participants per age band, empty bands included, percent of all rows;
    one ``('No data', 0, '')`` row when no age falls in a band. One global
    aggregation counts every band."""
    band = age_band(F.col("age"))
    counts = profile.agg(
        F.count(F.lit(1)).alias("n"),
        F.count(band).alias("banded"),
        *[F.count_if(band == F.lit(label)).alias(f"b{i}") for i, (label, _, _) in enumerate(AGE_BANDS)],
    )
    n, banded = F.col("n"), F.col("banded")
    rows = [
        F.struct(
            F.lit(label).alias("Category"),
            F.col(f"b{i}").cast("long").alias("Count"),
            percent_text(F.try_divide(F.col(f"b{i}") * F.lit(100.0), n.cast("double"))).alias("Percentage"),
            (banded > 0).alias("keep"),
        )
        for i, (label, _, _) in enumerate(AGE_BANDS)
    ]
    rows.append(
        F.struct(F.lit("No data").alias("Category"), F.lit(0).cast("long").alias("Count"), F.lit("").alias("Percentage"), (banded == 0).alias("keep"))
    )
    return counts.select(F.inline(F.array(*rows))).filter("keep").drop("keep")
