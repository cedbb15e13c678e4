"""Date and time parsing of dirty export text.

Every parser is explicit about the accepted layout and returns null for
anything else. Times are built from their parts in UTC, so results do not
depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def _parse_utc(text: Column, pattern: str) -> Column:
    """Parse ``text`` with ``pattern`` as a UTC wall time; null when it does not fit.

    A literal ``Z`` zone is appended so the result does not depend on the
    session time zone; Spark rejects impossible dates and times.
    """
    return F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit(pattern + "X"))


def iso_date_prefix(c: Column) -> Column:
    """A valid ``yyyy-MM-dd`` at the start of ``c`` when the rest is empty or
    begins with a space or ``T``; otherwise null (``''``, ``'NA'``, other layouts)."""
    ok = c.rlike(r"(?s)^\d{4}-\d{2}-\d{2}([ T].*)?\z")
    return F.when(ok, F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd"))


def ymd_time_prefix(c: Column) -> Column:
    """First of ``yyyy-MM-dd HH:mm:ss``, ``yyyy-MM-dd HH:mm``, ``yyyy-MM-dd``
    that matches the start of ``c`` (trailing text ignored), as a UTC instant;
    a bare date is midnight."""
    return F.coalesce(
        _parse_utc(F.substring(c, 1, 19), "yyyy-MM-dd HH:mm:ss"),
        _parse_utc(F.substring(c, 1, 16), "yyyy-MM-dd HH:mm"),
        _parse_utc(F.substring(c, 1, 10), "yyyy-MM-dd"),
    )


_MDY = r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{1,2}:\d{1,2}"


def mdy_time(c: Column) -> Column:
    """``M/d/yyyy H:m:s`` with one- or two-digit fields and a four-digit year,
    trailing text ignored, as a UTC instant; ISO and other layouts give null."""
    return _parse_utc(F.regexp_extract(c, _MDY, 0), "M/d/yyyy H:m:s")


def log_minute_time(c: Column) -> Column:
    """First 16 characters read as ``yyyy-MM-dd HH:mm`` in UTC (seconds ignored)."""
    return _parse_utc(F.substring(c, 1, 16), "yyyy-MM-dd HH:mm")


def iso_instant(c: Column) -> Column:
    """ISO-8601 date-time with an offset or ``Z``; a bare one is read as UTC."""
    has_zone = c.rlike(r"(Z|[+-]\d{2}:?\d{2})$")
    return F.when(c.rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}"), F.when(has_zone, c).otherwise(F.concat(c, F.lit("Z"))).try_cast("timestamp"))


def wall_time(c: Column) -> Column:
    """First 19 characters of an ISO date-time as wall-clock time, offset
    ignored, returned as a TIMESTAMP that reads the same in UTC."""
    return _parse_utc(F.substring(c, 1, 19), "yyyy-MM-dd'T'HH:mm:ss")


def utc_midnight(d: Column) -> Column:
    """A DATE as the UTC instant of its midnight."""
    return F.timestamp_micros(F.unix_date(d).cast("long") * F.lit(86_400_000_000))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def add_days(ts: Column, days) -> Column:
    """Instant plus a whole number of days (``days`` may be a column)."""
    days_col = days if isinstance(days, Column) else F.lit(days)
    return F.timestamp_micros(F.unix_micros(ts) + days_col.cast("long") * F.lit(86_400_000_000))


def utc_text(ts: Column, pattern: str) -> Column:
    """Format an instant in UTC, whatever the session zone."""
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), pattern)
