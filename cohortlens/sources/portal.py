"""The session portal: the traditional arm's session export, its download
payloads, and CSV save and reload."""

from __future__ import annotations

import csv
import io
import sys

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.functions.times import ymd_time_prefix
from cohortlens.sources.tables import require_columns

SESSION_SCHEMA = T.StructType(
    [
        T.StructField("subject_id", T.StringType()),
        T.StructField("session", T.IntegerType()),
        T.StructField("start_time", T.StringType()),
        T.StructField("end_time", T.StringType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("finished", T.IntegerType()),
        T.StructField("test_data", T.StringType()),
    ]
)
SESSION_REQUIRED = ("subject_id", "session", "start_time")


def ingest_portal_sessions(raw: DataFrame) -> DataFrame:
    """Typed sessions, one row per export row (repeats kept, nothing dropped).

    ``start_ts``/``end_ts``: the first of ``yyyy-MM-dd HH:mm:ss``,
    ``yyyy-MM-dd HH:mm`` and ``yyyy-MM-dd`` matching the start of the text,
    in UTC; anything else is null. Fails before reading rows when a required
    column is missing.
    """
    require_columns(raw, SESSION_REQUIRED, "portal session export")

    def opt(name: str, dtype: str):
        return F.col(name).cast(dtype) if name in raw.columns else F.lit(None).cast(dtype)

    return raw.select(
        F.col("subject_id").cast("string").alias("subject_id"),
        F.col("session").cast("int").alias("session"),
        ymd_time_prefix(F.col("start_time")).alias("start_ts"),
        (ymd_time_prefix(F.col("end_time")) if "end_time" in raw.columns else F.lit(None).cast("timestamp")).alias("end_ts"),
        opt("score", "double").alias("score"),
        opt("finished", "int").alias("finished"),
        opt("test_data", "string").alias("test_data"),
    )


def write_typed_sessions(typed: DataFrame, path: str) -> None:
    """Write the typed session table as Parquet (overwrites ``path``)."""
    typed.write.mode("overwrite").parquet(path)


# ---------------------------------------------------------------- downloads

_PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField(
            "components",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField(
                            "effects",
                            T.StructType(
                                [
                                    T.StructField(
                                        "download",
                                        T.StructType(
                                            [T.StructField("content", T.StringType()), T.StructField("filename", T.StringType())]
                                        ),
                                    )
                                ]
                            ),
                        )
                    ]
                )
            ),
        )
    ]
)
_CSV_RECORDS = T.ArrayType(T.ArrayType(T.StringType()))


@F.pandas_udf(_CSV_RECORDS)
def csv_records(texts: pd.Series) -> pd.Series:
    """Split CSV text into records of fields (RFC 4180: quoted fields, doubled
    quotes, line breaks inside quotes, LF or CRLF). Blank lines are skipped;
    fields may be of any length."""
    csv.field_size_limit(sys.maxsize)

    def parse(text):
        if text is None:
            return None
        return [rec for rec in csv.reader(io.StringIO(text, newline="")) if rec]

    return texts.map(parse)


def _decoded_payloads(downloads: DataFrame) -> DataFrame:
    require_columns(downloads, ("download_id", "body"), "portal downloads")
    parsed = downloads.select(
        F.col("download_id").cast("long").alias("download_id"),
        # As the only element of an array, the body has to be JSON to its end.
        F.from_json(F.concat(F.lit("["), "body", F.lit("]")), T.ArrayType(_PAYLOAD_SCHEMA)).alias("payloads"),
        F.get_json_object(F.col("body"), "$").isNotNull().alias("looks_json"),
    ).withColumn("payload", F.when(F.size("payloads") == 1, F.get("payloads", F.lit(0))))
    content = F.get(F.filter(F.col("payload.components"), lambda c: c["effects"]["download"]["content"].isNotNull()), 0)[
        "effects"
    ]["download"]["content"]
    b64 = F.regexp_replace(content, r"[\r\n]", "")
    valid_b64 = b64.rlike(r"^[A-Za-z0-9+/]*={0,2}$") & (F.length(b64) % 4 == 0)
    decoded = F.when(valid_b64, F.try_to_binary(b64, F.lit("base64")))
    text = F.try_validate_utf8(decoded.cast("string"))
    return parsed.select(
        "download_id",
        F.when(~F.col("looks_json") | F.col("payload").isNull(), F.lit("body is not JSON"))
        .when(content.isNull(), F.lit("no download content"))
        .when(decoded.isNull(), F.lit("invalid base64"))
        .when(text.isNull(), F.lit("content is not UTF-8"))
        .alias("reason"),
        F.regexp_replace(text, "^\\uFEFF", "").alias("csv_text"),
    )


def embedded_records(downloads: DataFrame) -> DataFrame:
    """The records of every CSV that can be decoded, their fields still as text:
    ``download_id, header, fields``. A CSV that has only a header gives one row
    with null ``fields``."""
    good = _decoded_payloads(downloads).filter(F.col("reason").isNull()).select("download_id", csv_records(F.col("csv_text")).alias("recs"))
    rest = F.slice(F.col("recs"), 2, F.greatest(F.size("recs") - 1, F.lit(0)))
    return good.where(F.size("recs") > 0).select("download_id", F.col("recs")[0].alias("header"), F.explode_outer(rest).alias("fields"))


def unpack_embedded_csv(downloads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Decode the session CSVs carried base64-encoded in download responses.

    Returns ``(rows, rejects)``. ``rows``: one row per CSV data record with
    ``download_id``, 1-based ``line`` and the seven session columns (``NA``
    is null, empty numbers are null, empty text stays ``''``). ``rejects``:
    ``download_id, reason`` for bodies that are not JSON as a whole, carry no
    download content, or hold invalid base64 or text that is not UTF-8. A
    byte-order mark before the header is ignored.
    """
    payloads = _decoded_payloads(downloads)
    rejects = payloads.filter(F.col("reason").isNotNull()).select("download_id", "reason")
    good = payloads.filter(F.col("reason").isNull()).select("download_id", csv_records(F.col("csv_text")).alias("recs"))
    exploded = good.select(
        "download_id",
        F.col("recs")[0].alias("header"),
        F.posexplode(F.slice(F.col("recs"), 2, F.greatest(F.size("recs") - 1, F.lit(0)))).alias("pos", "fields"),
    )

    def field(name: str):
        idx = F.array_position(F.col("header"), F.lit(name)).cast("int")
        v = F.when(idx > 0, F.try_element_at(F.col("fields"), idx))
        return F.when(v != "NA", v)

    def number(name: str, dtype: str):
        v = F.regexp_replace(field(name), r"^\s+|\s+$", "")
        return F.when(v != "", v.try_cast(dtype))

    rows = exploded.select(
        "download_id",
        (F.col("pos") + 1).cast("int").alias("line"),
        field("subject_id").alias("subject_id"),
        number("session", "int").alias("session"),
        field("start_time").alias("start_time"),
        field("end_time").alias("end_time"),
        number("score", "double").alias("score"),
        number("finished", "int").alias("finished"),
        field("test_data").alias("test_data"),
    )
    return rows, rejects


# ---------------------------------------------------------------- CSV files

# Spark's CSV writer trims surrounding white space unless told otherwise; values must round-trip.
_KEEP_WHITESPACE = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
CSV_WRITE_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "nullValue": "NA", "emptyValue": '""', **_KEEP_WHITESPACE}
CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "NA",
    "multiLine": "true",
    "mode": "FAILFAST",
    **_KEEP_WHITESPACE,
}


def write_sessions_csv(sessions: DataFrame, path: str) -> None:
    """Save sessions as a folder of headed CSV files: fields with commas,
    quotes or line breaks are quoted with quotes doubled; null is ``NA``."""
    sessions.select([f.name for f in SESSION_SCHEMA.fields]).write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)


def read_sessions_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a headed session CSV folder with the declared types."""
    return spark.read.schema(SESSION_SCHEMA).options(**CSV_READ_OPTIONS).csv(path)
