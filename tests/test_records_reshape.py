"""Dictionary-driven projections checked against a plain-Python rendering."""

from __future__ import annotations

from cohortlens.plans import records


def _py_rows(df):
    return [r.asDict() for r in df.collect()]


def test_ingest_record_export_matches_python(spark, odd_dir):
    export = _py_rows(spark.read.parquet(f"{odd_dir}/record_export.parquet"))
    dictionary = _py_rows(spark.read.parquet(f"{odd_dir}/data_dictionary.parquet"))
    columns = spark.read.parquet(f"{odd_dir}/record_export.parquet").columns
    fields = []
    for d in sorted(dictionary, key=lambda d: (d["field_order"], d["field_name"])):
        name = d["field_name"]
        if name == "record_id":
            continue
        if d["field_type"] == "checkbox":
            fields += [c for c in columns if c.startswith(name + "___")]
        else:
            fields.append(name)
    expected = sorted(
        (r["export_pos"], r["record_id"], r["redcap_event_name"], f, (r.get(f) if r.get(f) is not None else "")) for r in export for f in fields
    )
    got = sorted(tuple(r) for r in records.conformed_records(spark, odd_dir).collect())
    assert got == expected


def test_select_records_enrollment_form(spark, odd_dir):
    export = _py_rows(spark.read.parquet(f"{odd_dir}/record_export.parquet"))
    expected = sorted(
        (r["export_pos"], r["record_id"], r.get("guid") or "", r.get("demo_ethnicity") or "", r.get("enrollment_complete") or "")
        for r in export
        if r["redcap_event_name"] == "week_0_eligibility_arm_1"
    )
    got = sorted(tuple(r) for r in records.select_records(spark, odd_dir).collect())
    assert got == expected and got


def test_survey_completions_match_python(spark, odd_dir):
    export = _py_rows(spark.read.parquet(f"{odd_dir}/record_export.parquet"))
    dictionary = _py_rows(spark.read.parquet(f"{odd_dir}/data_dictionary.parquet"))
    firsts = {}
    for d in dictionary:
        for suffix in ("_timestamp", "_complete"):
            if d["field_name"].endswith(suffix):
                inst = d["field_name"][: -len(suffix)]
                firsts[inst] = min(firsts.get(inst, 10**9), d["field_order"])
    expected = []
    for r in export:
        for inst in firsts:
            ts = r.get(f"{inst}_timestamp") or ""
            done = r.get(f"{inst}_complete") or ""
            if ts != "" or done != "":
                expected.append((r["export_pos"], r["record_id"], inst, ts, done))
    got = sorted(tuple(r) for r in records.survey_completions(spark, odd_dir).collect())
    assert got == sorted(expected) and got
    long = records.unpivot_surveys(spark, odd_dir)
    assert long.count() == len(export) * len(firsts)


def test_screening_laws(spark, sf01):
    from pyspark.sql import functions as F

    hist = records.screening_history(spark, sf01)
    bad = hist.filter((F.col("hispanic_count") > F.col("eligible_count")) | (F.col("eligible_count") > F.col("total_screenings")))
    assert bad.count() == 0 and hist.agg(F.sum("total_screenings")).first()[0] > 0
    monthly = records.monthly_enrollment(spark, sf01).agg(F.sum("count")).first()[0]
    stats = records.enrollment_stats(spark, sf01).first()
    assert monthly == stats.valid_dates_count
    assert records.eligibility_flag(spark, sf01).filter(F.col("eligible").isNull()).count() == 0


def test_profile_keeps_one_row_per_screening_row(spark, odd_dir):
    from pyspark.sql import functions as F

    raw = spark.read.parquet(f"{odd_dir}/record_export.parquet")
    screening_rows = raw.filter(F.col("redcap_event_name") == "eligibility_screen_arm_1").count()
    assert records.demographic_profile(spark, odd_dir).count() == screening_rows > 0


def test_id_column_detection_order():
    from cohortlens.sources.records import detect_id_column

    assert detect_id_column(["record_id", "study_id", "guid"]) == "guid"
    assert detect_id_column(["record_id", "unique_id", "participant_guid"]) == "participant_guid"
    assert detect_id_column(["record_id", "Site_GUID_2", "UniqueKey"]) == "Site_GUID_2"
    assert detect_id_column(["record_id", "name"]) is None


def test_select_records_options(spark):
    from cohortlens.sources.records import select_records

    # Made-up records and dictionary for the test.
    export = spark.createDataFrame(
        [(1, "A", "week_0_eligibility_arm_1", "G1", "1", "0", "1"), (2, "B", "baseline_arm_1", None, "", "1", "0")],
        "export_pos bigint, record_id string, redcap_event_name string, guid string, raceid___1 string, raceid___2 string, other string",
    )
    dictionary = spark.createDataFrame(
        [("record_id", "f", "text", 1), ("guid", "f", "text", 2), ("raceid", "f", "checkbox", 3), ("missing", "f", "text", 4), ("other", "g", "text", 5)],
        "field_name string, form_name string, field_type string, field_order int",
    )
    got = select_records(export, dictionary, forms=["f"], record_ids=spark.createDataFrame([("B",)], "record_id string"))
    assert got.columns == ["export_pos", "record_id", "guid", "raceid___1", "raceid___2", "missing"]
    assert [tuple(r) for r in got.collect()] == [(2, "B", "", "", "1", "")]
    everything = select_records(export, dictionary, events=["week_0_eligibility_arm_1"])
    assert everything.columns == ["export_pos", "record_id", "guid", "raceid___1", "raceid___2", "other"] and everything.count() == 1
