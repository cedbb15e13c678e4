"""The record system's wide export and its data dictionary.

The export is a longitudinal wide table: several rows per ``record_id``, one
per study event, every value text. The dictionary lists the expected fields;
it is small and fixed per study, so only its field *names* are brought to
the Spark driver to build projections. Record rows never leave the executors.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.config import ID_COLUMN_CANDIDATES
from cohortlens.sources.tables import require_columns

RECORD_KEYS = ("export_pos", "record_id", "redcap_event_name")


def scan_dictionary(raw: DataFrame) -> DataFrame:
    """``field_name, form_name, field_type`` with null as ``''``, and ``field_order``."""
    require_columns(raw, ("field_name", "form_name", "field_type", "field_order"), "data dictionary")
    return raw.select(
        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("field_name", "form_name", "field_type")],
        F.col("field_order").cast("int").alias("field_order"),
    )


def dictionary_fields(dictionary: DataFrame, forms: Sequence[str] | None = None) -> list[tuple[str, str]]:
    """``(field_name, field_type)`` pairs in field order, optionally for some forms.

    Only the names are collected: they are the schema of the result.
    """
    d = scan_dictionary(dictionary)
    if forms is not None:
        d = d.filter(F.col("form_name").isin(list(forms)))
    rows = d.orderBy("field_order", "field_name").collect()
    return [(r.field_name, r.field_type) for r in rows]


def expand_checkboxes(fields: Sequence[tuple[str, str]], columns: Sequence[str]) -> list[str]:
    """Field names as export columns: a checkbox field stands for ``field___N``."""
    out: list[str] = []
    for name, ftype in fields:
        if ftype == "checkbox":
            pat = re.compile(re.escape(name) + r"___.+")
            out.extend(c for c in columns if pat.fullmatch(c))
        else:
            out.append(name)
    return out


def text_or_blank(df: DataFrame, name: str):
    """A column's value with null as ``''``; an absent column is all ``''``."""
    if name in df.columns:
        return F.coalesce(F.col(name).cast("string"), F.lit(""))
    return F.lit("")


def conform_long(records: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Every dictionary field for every export row, as
    ``export_pos, record_id, redcap_event_name, field_name, value``.

    Missing columns and nulls become ``''``; values are not trimmed or
    recased; columns outside the dictionary are dropped.
    """
    require_columns(records, RECORD_KEYS, "record export")
    fields = [f for f in expand_checkboxes(dictionary_fields(dictionary), records.columns) if f != "record_id"]
    if not fields:
        schema = "export_pos bigint, record_id string, redcap_event_name string, field_name string, value string"
        return records.sparkSession.createDataFrame([], schema)
    pairs = F.array(*[F.struct(F.lit(f).alias("field_name"), text_or_blank(records, f).alias("value")) for f in fields])
    return records.select(
        F.col("export_pos").cast("long").alias("export_pos"),
        "record_id",
        "redcap_event_name",
        F.inline(pairs),
    )


def select_records(
    records: DataFrame,
    dictionary: DataFrame,
    forms: Sequence[str] | None = None,
    fields: Sequence[str] | None = None,
    events: Sequence[str] | None = None,
    record_ids: Sequence[str] | DataFrame | None = None,
) -> DataFrame:
    """Fields of the chosen forms (and/or named fields) for the chosen events and
    records; ``None`` means all. ``record_id`` is always kept; absent columns
    and nulls read as ``''``."""
    require_columns(records, RECORD_KEYS, "record export")
    chosen: list[str] = []
    if forms is not None:
        chosen.extend(expand_checkboxes(dictionary_fields(dictionary, forms), records.columns))
    if fields is not None:
        chosen.extend(fields)
    if forms is None and fields is None:
        chosen = [c for c in records.columns if c not in RECORD_KEYS]
    chosen = [c for i, c in enumerate(chosen) if c != "record_id" and c not in chosen[:i]]
    out = records
    if events is not None:
        out = out.filter(F.col("redcap_event_name").isin(list(events)))
    if isinstance(record_ids, DataFrame):
        out = out.join(record_ids.select("record_id").distinct(), "record_id", "left_semi")
    elif record_ids is not None:
        out = out.filter(F.col("record_id").isin(list(record_ids)))
    return out.select(
        F.col("export_pos").cast("long").alias("export_pos"),
        "record_id",
        *[text_or_blank(records, c).alias(c) for c in chosen],
    )


def detect_id_column(columns: Sequence[str]) -> str | None:
    """The global-ID column: the first preferred name present, else the first
    column whose name contains ``guid`` or ``unique`` in any case, else None."""
    for name in ID_COLUMN_CANDIDATES:
        if name in columns:
            return name
    for c in columns:
        low = c.lower()
        if "guid" in low or "unique" in low:
            return c
    return None


def detect_id_column_frame(spark: SparkSession, records: DataFrame) -> DataFrame:
    """One-row frame naming the detected global-ID column (null when none)."""
    schema = T.StructType([T.StructField("guid_field", T.StringType())])
    return spark.createDataFrame([(detect_id_column(records.columns),)], schema)
