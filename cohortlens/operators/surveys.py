"""Survey instruments and their completion.

Instruments are discovered from the dictionary's ``<name>_timestamp`` and
``<name>_complete`` fields. Only instrument *names* reach the Spark driver (a
bounded schema description); the unpivot itself is a per-row ``inline``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.sources.records import scan_dictionary, text_or_blank

_SUFFIX = r"_(timestamp|complete)$"


def discover_instruments(dictionary: DataFrame) -> DataFrame:
    """Distinct instrument names with their position (1, 2, ...) by each
    instrument's least field order."""
    d = scan_dictionary(dictionary).filter(F.col("field_name").rlike(_SUFFIX))
    firsts = d.groupBy(F.regexp_replace("field_name", _SUFFIX, "").alias("instrument")).agg(F.min("field_order").alias("o"))
    # One row per instrument of a bounded dictionary: a single ordered partition is cheap.
    return firsts.select("instrument", F.row_number().over(Window.orderBy("o", "instrument")).cast("int").alias("position"))


def instrument_names(dictionary: DataFrame) -> list[str]:
    """Instrument names in definition order (collects only the bounded dictionary)."""
    rows = discover_instruments(dictionary).orderBy("position").collect()
    return [r.instrument for r in rows]


def unpivot_surveys(records: DataFrame, instruments: list[str]) -> DataFrame:
    """One row per export row and instrument: ``export_pos, record_id,
    survey_instrument, survey_timestamp, survey_complete``; null or an absent
    column reads as ``''``, so a half-present pair stays."""
    if not instruments:
        return records.sparkSession.createDataFrame(
            [], "export_pos bigint, record_id string, survey_instrument string, survey_timestamp string, survey_complete string"
        )
    pairs = F.array(
        *[
            F.struct(
                F.lit(i).alias("survey_instrument"),
                text_or_blank(records, f"{i}_timestamp").alias("survey_timestamp"),
                text_or_blank(records, f"{i}_complete").alias("survey_complete"),
            )
            for i in instruments
        ]
    )
    return records.select(F.col("export_pos").cast("long").alias("export_pos"), "record_id", F.inline(pairs))


def survey_completions(long: DataFrame) -> DataFrame:
    """Rows where a survey was started or has any completion code (``'0'`` counts)."""
    return long.filter((F.col("survey_timestamp") != "") | (F.col("survey_complete") != ""))


def intersect_instruments(instruments: list[str], requested: list[str] | None) -> list[str]:
    """Instruments both defined and requested, in definition order; ``None`` requests all."""
    if requested is None:
        return list(instruments)
    wanted = set(requested)
    return [i for i in instruments if i in wanted]
