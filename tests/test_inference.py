"""Column types of headed CSVs, inferred from all values. All values are made up."""

from __future__ import annotations

import math

import pytest

from cohortlens.plans import portal
from cohortlens.sources.inference import column_types, typed_records
from cohortlens.sources.portal import embedded_records

SCHEMA = "header array<string>, fields array<string>"


def types_of(records) -> dict:
    return {r.column_name: (r.inferred_type, r.fields, r.missing) for r in column_types(records).collect()}


@pytest.mark.parametrize(("values", "kind"), [
    ([], "logical"), (["NA", "", " \t"], "logical"), (["T", "false", "NA"], "logical"), (["T", "True"], "character"), ([" T"], "character"),
    (["1", " -2147483647", "+7\t", ""], "integer"), (["2147483648"], "double"), (["-2147483648", "1"], "double"), (["0" * 30 + "1"], "integer"), (["9" * 40], "double"),
    (["1", "1.5"], "double"), (["1e5", ".5", "5.", "-Inf", "NaN"], "double"), (["+Inf"], "character"), (["1", "1,5"], "character"), (["1", "T"], "character"),
    (["1d"], "character"), (["0x1F"], "character"), (["NA", "na"], "character"), (["2025-01-01"], "character"), (["1 2"], "character"),
])
def test_the_first_type_that_fits_all_values(spark, values, kind):
    records = spark.createDataFrame([(["a"], None), *((["a"], [v]) for v in values)], SCHEMA).repartition(3)
    assert types_of(records)["a"] == (kind, len(values), sum(v.strip() in ("", "NA") for v in values))


def test_headers_that_differ(spark):
    rows = [(["a", "b"], ["1", "x"]), (["b", "a"], ["2", "2.5"]), (["a", "b", "c"], ["3"]), (["a"], ["NA", "beyond the header"]), (["", "A", "b", "b"], ["T", "7", "y", "z"])]
    records = spark.createDataFrame(rows, SCHEMA)
    types = column_types(records)
    assert types_of(records) == {"a": ("double", 4, 1), "b": ("character", 4, 0), "c": ("logical", 0, 0), "": ("logical", 1, 0), "A": ("integer", 1, 0)}
    assert types_of(records.union(records)).keys() == types_of(records).keys()
    table = typed_records(records, types)
    assert dict(table.dtypes) == {"column_1": "boolean", "A": "int", "a_3": "double", "b": "string", "c": "boolean"}
    assert sorted((tuple(r) for r in table.collect()), key=str) == sorted([(None, None, 1.0, "x", None), (None, None, 2.5, "2", None), (None, None, 3.0, None, None), (None, None, None, None, None), (True, 7, None, "y", None)], key=str)


@pytest.mark.parametrize("folder", ["sf01", "odd_dir"])
def test_download_payloads(spark, folder, request, tmp_path):
    folder = request.getfixturevalue(folder)
    types = {r.column_name: r for r in portal.scan_csv_export(spark, folder, str(tmp_path / "typed")).collect()}
    records = embedded_records(spark.read.parquet(f"{folder}/portal_downloads.parquet")).collect()
    seen = {name: [r.fields[i] for r in records if r.fields is not None for i, n in enumerate(r.header) if n == name and i < len(r.fields)] for r in records for name in r.header}
    assert types.keys() == seen.keys() and "session" in types
    for name, values in seen.items():
        said = [v for v in values if v.strip() not in ("", "NA")]
        assert (types[name].fields, types[name].missing) == (len(values), len(values) - len(said))
    assert (types["session"].inferred_type, types["score"].inferred_type, types["subject_id"].inferred_type) == ("integer", "double", "character")
    typed, untyped = spark.read.parquet(str(tmp_path / "typed")), portal.unpack_embedded_csv(spark, folder)
    number = lambda x: "nan" if isinstance(x, float) and math.isnan(x) else x
    read = lambda df: sorted((str([number(x) for x in r]) for r in df.select("download_id", "session", "score").collect()))
    assert read(typed) == read(untyped)
