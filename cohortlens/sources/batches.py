"""Record exports as the API returns them, one JSON document per batch, and saved reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.times import iso_date_prefix
from cohortlens.sources import versions

#: The fields of an exported record.
RECORD_FIELDS = """
    record_id redcap_event_name interview_date phq8score
    r01es_commute r01es_local r01es_phone r01es_computer r01es_bpd r01es_psychotherapy r01es_druguse
    medchng r01es_medstop r01es_medstart r01es_name r01es_phonenumber r01es_hispanic guid
    raceid___1 raceid___2 raceid___3 raceid___4 raceid___5 raceid___6 raceid___7
    demo_ethnicity gender_identity interview_age eligibility_screen_complete
    baseline_survey_timestamp baseline_survey_complete week4_survey_timestamp week4_survey_complete
    week12_survey_timestamp week12_survey_complete
""".split()
RECORD_KEY = ("record_id", "redcap_event_name")
_ORDER = ("exported_at", "batch_id", "pos")
#: Parts of the table of current records; one task writes a part.
BUCKETS = 64


def _objects(batches: DataFrame) -> DataFrame:
    """Each batch with its array of objects, null where the body as a whole is not one."""
    # As the only element of an array, the body has to be JSON to its end.
    parsed = F.from_json(F.concat(F.lit("["), "body", F.lit("]")), "array<array<map<string,string>>>")
    found = batches.withColumn("_parsed", parsed).withColumn("_objects", F.when(F.size("_parsed") == 1, F.get("_parsed", F.lit(0))))
    return found.withColumn("_objects", F.when(F.forall("_objects", lambda o: o.isNotNull()), F.col("_objects")))


def scan_records_json(batches: DataFrame) -> DataFrame:
    """One text row per object of every readable batch: ``batch_id, pos`` (from 1) and the
    record fields, with missing keys and JSON nulls as ``''``."""
    rows = _objects(batches).select(F.col("batch_id").cast("long").alias("batch_id"), "exported_at", F.posexplode("_objects").alias("_at", "_o"))
    values = [F.coalesce(F.try_element_at("_o", F.lit(f)), F.lit("")).alias(f) for f in RECORD_FIELDS]
    return rows.select("batch_id", (F.col("_at") + 1).cast("int").alias("pos"), "exported_at", *values)


def unreadable_batches(batches: DataFrame) -> DataFrame:
    """``batch_id`` of each body that is not a JSON array of objects, such as an error or a cut-off text."""
    return _objects(batches).where("_objects is null").select(F.col("batch_id").cast("long").alias("batch_id"))


def latest_states(rows: DataFrame) -> DataFrame:
    """The last exported row of each record and study event."""
    others = [c for c in rows.columns if c not in RECORD_KEY]
    last = F.max(F.struct(*_ORDER, *(c for c in others if c not in _ORDER))).alias("last")
    return rows.groupBy(*RECORD_KEY).agg(last).select(*RECORD_KEY, "last.*")


def merge_record_batches(spark: SparkSession, batches: DataFrame, table_path: str, buckets: int = BUCKETS) -> DataFrame:
    """Merge batches into the table of current records at ``table_path`` and return it.

    The table keeps one row per record and study event, in buckets of that key. A merge
    reads the buckets of the records it brings and rewrites those in which a state is
    newer; the others keep their files. Merging in another order or again gives the same
    rows, and readers are never disturbed. ``buckets`` stays the same for a table.
    """
    bucket = F.pmod(F.xxhash64(*RECORD_KEY), F.lit(buckets)).cast("int").alias("bucket")
    incoming = latest_states(scan_records_json(batches)).select("*", bucket).checkpoint()
    folders = versions.current_folders(spark, table_path)
    read = lambda numbers: versions.read_folders(spark, table_path, [folders[b] for b in numbers if b in folders], incoming.schema)
    numbers_of = lambda rows: [f"bucket={r.bucket}" for r in rows.select("bucket").distinct().collect()]
    known = read(numbers_of(incoming)).select(*RECORD_KEY, F.struct(*_ORDER).alias("known"))
    newer = incoming.join(known, [*RECORD_KEY], "left").where(F.col("known").isNull() | (F.struct(*_ORDER) > F.col("known"))).drop("known").checkpoint()
    if changed := numbers_of(newer):
        merged = latest_states(read(changed).unionByName(newer)).repartition("bucket")
        version = versions.new_version()
        merged.write.partitionBy("bucket").parquet(f"{table_path}/version={version}")
        versions.switch(spark, table_path, version, changed)
        folders = versions.current_folders(spark, table_path)
    return read(folders).drop("bucket")


def scan_saved_report(
    reports: DataFrame, report_id: str, fields: list[str], date_column: str, begin: dt.date | None = None, end: dt.date | None = None
) -> DataFrame:
    """Rows of one saved report dated in ``[begin, end]``; either may be left out, and
    without both, undated rows stay too. Values are unchanged."""
    rows = reports.where(F.col("report_id") == report_id)
    day = iso_date_prefix(F.col(date_column))
    rows = rows.where(day >= F.lit(begin)) if begin else rows
    rows = rows.where(day <= F.lit(end)) if end else rows
    return rows.select("report_row", *RECORD_KEY, *fields)
