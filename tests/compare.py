"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = (
    "record_export",
    "gameplay_log",
    "audit_log",
    "portal_sessions",
    "portal_downloads",
    "calendar_pages",
    "sheet_grids",
    "enrollment_targets",
    "staff_directory",
    "calendar_list",
    "data_dictionary",
    "record_batches",
    "saved_reports",
)


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    # A zone far from UTC shows that the check SQL does not depend on the session zone.
    con.execute("SET TimeZone = 'Asia/Kolkata'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, int) and not isinstance(v, bool):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else "") for x in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same_rows(spark_df, data_dir: str, sql: str) -> int:
    """Compare as multisets (column order from Spark); returns the row count."""
    cols, drows = duckdb_rows(data_dir, sql)
    assert cols == spark_df.columns, f"columns differ: duckdb {cols} vs spark {spark_df.columns}"
    srows = [tuple(r) for r in spark_df.collect()]
    a, b = normalized(srows), normalized(drows)
    if a != b:
        sa, sb = set(a), set(b)
        only_s = [r for r in a if r not in sb][:5]
        only_d = [r for r in b if r not in sa][:5]
        raise AssertionError(f"rows differ: spark {len(a)} duckdb {len(b)}\nonly spark: {only_s}\nonly duckdb: {only_d}")
    return len(a)
