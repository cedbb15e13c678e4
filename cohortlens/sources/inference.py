"""Headed CSV exports without a declared schema: column types inferred from all values.

What is known of a column is a few counts, of its fields and of those that each type
does not fit. Counts of any part of the data add up, so one aggregation infers the types
of all columns, with a single row per column and task to shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TRUE, _FALSE = ("T", "TRUE", "true"), ("F", "FALSE", "false")
_WHOLE = r"^[+-]?[0-9]+$"
_DECIMAL = r"^([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|-?Inf)$"
_LARGEST = 2_147_483_647
SQL_TYPES = {"logical": "boolean", "integer": "int", "double": "double", "character": "string"}


def _bare(value: Column) -> Column:
    return F.regexp_replace(value, r"^\s+|\s+$", "")


def is_missing(value: Column) -> Column:
    """Whether a field says nothing: ``NA``, empty or only white space."""
    return value.isNull() | (value == "NA") | (_bare(value) == "")


def column_types(records: DataFrame) -> DataFrame:
    """``column_name, inferred_type, fields, missing`` for every name in a header.

    ``records`` has a row per CSV record with the arrays ``header`` and ``fields``; a row
    with null ``fields`` stands for a header alone. A type is the first of logical,
    integer, double and character that fits every field that isn't missing, so a column
    without such fields is logical. Fields beyond the header are left out.
    """
    each = records.select("fields", F.posexplode("header").alias("at", "column_name"))
    value = F.get("fields", F.col("at"))
    each = each.select("column_name", (F.size("fields") > F.col("at")).alias("there"), value.alias("value"), is_missing(value).alias("missing"), _bare(value).alias("bare"))
    said = F.col("there") & ~F.col("missing")
    whole = F.col("bare").rlike(_WHOLE) & F.coalesce(F.abs(F.col("bare").try_cast("bigint")) <= _LARGEST, F.lit(False))
    fits = {"logical": F.col("value").isin(*_TRUE, *_FALSE), "integer": whole, "double": F.col("bare").rlike(_DECIMAL)}
    found = each.groupBy("column_name").agg(
        F.count_if("there").alias("fields"),
        F.count_if(F.col("there") & F.col("missing")).alias("missing"),
        *(F.count_if(said & ~fit).alias(f"not_{name}") for name, fit in fits.items()),
    )
    first = F.coalesce(*(F.when(F.col(f"not_{name}") == 0, name) for name in fits), F.lit("character"))
    return found.select("column_name", first.alias("inferred_type"), "fields", "missing")


def _typed(value: Column, kind: str) -> Column:
    if kind == "logical":
        found = value.isin(*_TRUE)
    elif kind == "character":
        found = value
    else:
        found = _bare(value).try_cast(SQL_TYPES[kind])
    return F.when(~is_missing(value), found)


def typed_records(records: DataFrame, types: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The records as a table whose columns have the inferred types, after the ``keep`` columns.

    Missing fields are null. Of columns with the same name in one header the first is
    taken. A column without a name, or whose name differs from another in case only, gets
    a number behind it.
    """
    columns, taken = [], {k.lower() for k in keep}
    for number, (name, kind) in enumerate(sorted((r.column_name, r.inferred_type) for r in types.collect()), 1):
        at = F.array_position("header", F.lit(name)).cast("int")
        label = name if name and name.lower() not in taken else f"{name or 'column'}_{number}"
        taken.add(label.lower())
        columns.append(_typed(F.when(at > 0, F.get("fields", at - 1)), kind).alias(label))
    return records.where("fields is not null").select(*keep, *columns)
