"""Reports for running the study as a whole: flow, attendance, work lists and data checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.config import AGE_BANDS, DEFAULT_PROTOCOL, StudyClock, StudyProtocol
from cohortlens.functions.times import add_days, iso_date_prefix
from cohortlens.operators import followups
from cohortlens.operators.numbering import with_running_total
from cohortlens.operators.screening import eligibility_flag


def study_flow(records: DataFrame, enrolled: DataFrame, trained_ids: DataFrame, tagged: DataFrame) -> DataFrame:
    """Screened records by the month of their first screening date, and how many of
    them reached each stage. ``trained_ids`` has an ``id`` for anyone who has trained.

    Every source is brought down to one row per record before it is joined.
    """
    flags = eligibility_flag(records).groupBy("record_id").agg(F.bool_or("eligible").alias("eligible"))
    screening = records.where(F.col("redcap_event_name") == DEFAULT_PROTOCOL.screening_event)
    first = screening.groupBy("record_id").agg(F.min(iso_date_prefix(F.col("interview_date"))).alias("day"))
    events = tagged.groupBy(F.col("record").alias("record_id")).agg(*(F.bool_or(t).alias(t) for t in followups.TAGS))
    started = trained_ids.select(F.col("id").alias("record_id")).distinct().withColumn("started", F.lit(True))
    joined = first.join(flags, "record_id", "left").join(events, "record_id", "left").join(started, "record_id", "left")
    joined = joined.join(enrolled.select("record_id").withColumn("enrolled", F.lit(True)), "record_id", "left")
    stages = ("eligible", "enrolled", "started", "anchor", "done_w12", "done_w16", "done_w28", "withdrawal")
    month = F.coalesce(F.date_format("day", "yyyy-MM"), F.lit("undated")).alias("month")
    return joined.groupBy(month).agg(F.count("*").alias("screened"), *(F.count_if(F.coalesce(s, F.lit(False))).alias(s) for s in stages))


def training_adherence(
    grid: DataFrame, best: DataFrame, sessions: DataFrame, clock: StudyClock, protocol: StudyProtocol = DEFAULT_PROTOCOL
) -> DataFrame:
    """Attendance per arm, start month and finished study week.

    ``grid`` and ``best`` are the gamified arm's study weeks and highest sessions;
    ``sessions`` are the other arm's typed sessions of real participants.
    """
    games = grid.where("id is not null").join(best, ["id", "week"], "left")
    games = games.select(F.lit("gamified").alias("arm"), add_days(F.col("start"), (1 - F.col("week")) * 7).alias("begun"), "week", "end", F.coalesce("sess_cnt", F.lit(0.0)).alias("done"))
    own = sessions.where("subject_id is not null").select(F.col("subject_id").alias("id"), "start_ts", "session")
    begun = own.groupBy("id").agg(F.min("start_ts").alias("begun")).where("begun is not null")
    days = F.floor((F.unix_micros("start_ts") - F.unix_micros("begun")) / F.lit(7 * 86_400_000_000)) + 1
    held = own.where("session is not null and start_ts is not null").join(begun, "id").groupBy("id", days.cast("int").alias("week")).agg(F.count("*").alias("n"))
    weeks = begun.select("id", "begun", F.explode(F.sequence(F.lit(1), F.lit(protocol.study_weeks))).alias("week")).join(held, ["id", "week"], "left")
    portal = weeks.select(F.lit("traditional").alias("arm"), "begun", "week", add_days(F.col("begun"), F.col("week") * 7).alias("end"), F.coalesce(F.col("n").cast("double"), F.lit(0.0)).alias("done"))
    finished = games.unionByName(portal).where(clock.micros_since(F.col("end")) >= 0)
    month = F.date_format(F.to_utc_timestamp("begun", F.current_timezone()), "yyyy-MM").alias("start_month")
    return finished.groupBy("arm", month, F.col("week").cast("int").alias("week")).agg(
        F.count("*").alias("participants"),
        F.count_if(F.col("done") > 0).alias("attended"),
        F.count_if(F.col("done") >= protocol.sessions_per_week).alias("on_target"),
        F.sum("done").alias("sessions"),
    )


def work_list(name: str, rows: DataFrame, subject: str, line: Column, *order: Column | str) -> DataFrame:
    """A list's rows with their place in ``order``, from 1."""
    order = [F.col(c) if isinstance(c, str) else c for c in order]
    placed = with_running_total(rows.withColumns({"__subject": F.col(subject), "__line": line}), order)
    return placed.select(F.lit(name).alias("list"), F.col("position").cast("int").alias("position"), F.col("__subject").alias("subject"), F.col("__line").alias("line"))


def demographic_report(summary: DataFrame, ages: DataFrame, categories: DataFrame) -> DataFrame:
    """The demographic tables of one cohort as numbered sections; an empty cohort has its total only."""
    total = F.col("Metric") == "Total Participants"
    overall = summary.select(F.lit("overall").alias("section"), F.col("Metric").alias("label"), F.lit(None).cast("bigint").alias("count"), F.col("Value").alias("value"), F.when(total, 0).otherwise(1).alias("rank"))
    bands = F.array(*(F.lit(label) for label, _, _ in AGE_BANDS))
    parts = ages.select(F.lit("age_groups").alias("section"), F.col("Category").alias("label"), F.col("Count").alias("count"), F.col("Percentage").alias("value"), F.array_position(bands, F.col("Category")).cast("int").alias("rank"))
    parts = parts.unionByName(categories.select(F.col("dimension").alias("section"), F.col("Category").alias("label"), F.col("Count").alias("count"), F.col("Percentage").alias("value"), F.lit(0).alias("rank")))
    order = Window.partitionBy("section").orderBy(F.desc_nulls_last("count"), "rank", "label")
    anyone = summary.where(total & (F.col("Value") == "0")).isEmpty()
    rows = overall.unionByName(parts) if anyone else overall
    return rows.select("section", F.row_number().over(order).alias("position"), "label", "count", "value")


def codebook_check(records: DataFrame, dictionary: DataFrame) -> DataFrame:
    """How many rows of each study event fill each dictionary field, and with values outside its choices.

    One aggregation by event counts all fields; the dictionary names the columns.
    """
    fields = [r for r in dictionary.collect() if r.field_name not in ("record_id", "redcap_event_name")]
    counts, rows = [F.count("*").alias("total")], []
    for i, f in enumerate(fields):
        codes = [part.split(",")[0].strip() for part in f.select_choices.split("|")] if f.select_choices else None
        if f.field_type == "checkbox":
            boxes = [F.col(c) == "1" for c in records.columns if c.startswith(f"{f.field_name}___")]
            filled, codes = F.greatest(F.lit(False), F.lit(False), *(F.coalesce(b, F.lit(False)) for b in boxes)), None
        elif f.field_name in records.columns:
            filled = F.coalesce(~F.col(f.field_name).isin("", "NA"), F.lit(False))
        else:
            filled = F.lit(False)
        counts.append(F.count_if(filled).alias(f"f{i}"))
        known = F.col(f.field_name).isin(codes) if codes and f.field_name in records.columns else F.lit(True)
        counts.append(F.count_if(filled & ~known).alias(f"i{i}"))
        invalid = F.col(f"i{i}") if codes else F.lit(None).cast("bigint")
        rows.append(F.struct(F.lit(f.field_name).alias("field_name"), F.lit(f.form_name).alias("form_name"), F.col(f"f{i}").alias("filled"), invalid.alias("invalid")))
    by_event = records.groupBy("redcap_event_name").agg(*counts)
    found = by_event.select("redcap_event_name", "total", F.inline(F.array(*rows)))
    return found.select("field_name", "form_name", "redcap_event_name", "total", "filled", "invalid")
