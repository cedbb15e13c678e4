"""Parsing and formatting of dirty export values."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from cohortlens.functions.numbers import fixed1, lenient_decimal, percent_text, round_half_even
from cohortlens.functions.text import first_word
from cohortlens.functions.times import iso_date_prefix, log_minute_time, mdy_time, ymd_time_prefix


def _eval(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_iso_date_prefix(spark):
    got = _eval(spark, ["2026-06-30", "2026-06-30 10:00:00", "2026-06-30T10:00", "06/30/2026", "", "NA", None, "2026-02-30", "2026-06-30x", " 2026-06-30"], iso_date_prefix)
    d = dt.date(2026, 6, 30)
    assert got == [d, d, d, None, None, None, None, None, None, None]


def test_lenient_decimal(spark):
    got = _eval(spark, ["17", " 19", "17.0", "17d", "NaN", "Inf", "-inf", "", None, "1e1", ".5", "N/A", "17.", "+3"], lenient_decimal)
    assert got[:3] == [17.0, 19.0, 17.0]
    assert got[3] is None and got[4] is None
    assert math.isinf(got[5]) and got[5] > 0 and math.isinf(got[6]) and got[6] < 0
    assert got[7:] == [None, None, 10.0, 0.5, None, 17.0, 3.0]


def test_mdy_time(spark):
    got = _eval(spark, ["04/08/2025 03:48:06", "4/8/2025 3:48:06", "2025-04-08T03:48:06Z", "", "13/01/2025 00:00:00", "4/8/2025 3:48:06 extra"], mdy_time)
    t = dt.datetime(2025, 4, 8, 3, 48, 6)
    assert got == [t, t, None, None, None, t]


def test_log_minute_time_ignores_seconds(spark):
    got = _eval(spark, ["2025-11-02 03:14", "2025-11-02 03:14:59", "", "0000-00-00 00:00:00", "2025-11-02"], log_minute_time)
    t = dt.datetime(2025, 11, 2, 3, 14)
    assert got == [t, t, None, None, None]


def test_ymd_time_prefix_formats(spark):
    got = _eval(spark, ["2025-01-11 16:04:25", "2025-01-11 16:04", "2025-01-11", "2025-01-11T16:04:25Z", "01/15/2025 23:19", "NA", ""], ymd_time_prefix)
    assert got == [
        dt.datetime(2025, 1, 11, 16, 4, 25),
        dt.datetime(2025, 1, 11, 16, 4),
        dt.datetime(2025, 1, 11),
        dt.datetime(2025, 1, 11),
        None,
        None,
        None,
    ]


def test_half_even_rounding(spark):
    got = _eval(spark, [0.5, 1.5, 2.5, -0.5, 2.675], lambda c: round_half_even(c, 0), "double")
    assert got == [0.0, 2.0, 2.0, 0.0, 3.0]
    assert str(got[3]) == "0.0"


def test_percent_text(spark):
    got = _eval(spark, [50.0, 16.6666, 0.0, 100.0], percent_text, "double")
    assert got == ["50%", "16.7%", "0%", "100%"]


def test_first_word(spark):
    # Made-up names for the test.
    got = _eval(spark, ["Ana Maria", " Lead", None, "", "Solo", "Tab\tName", "ÉLODIE  X"], first_word)
    assert got == ["Ana", "", "Unknown", "Unknown", "Solo", "Tab", "ÉLODIE"]


def test_fixed1_prints_like_printf(spark):
    values = [0.15, 0.25, 46.15, 0.35, 2.675, 46.25, -0.15, 17.991480046, 1e-9, 99.95, 35.05]
    got = _eval(spark, values, fixed1, "double")
    assert got == ["%.1f" % v for v in values]


def test_clock_parsing():
    from cohortlens.config import StudyClock

    a = StudyClock.parse("2026-06-30 12:00:00")
    assert StudyClock.parse("2026-06-30T12:00:00Z") == a == StudyClock.parse("2026-06-30T07:00:00-05:00")
    assert a.today == dt.date(2026, 6, 30) and a.days_ago(30) == dt.date(2026, 5, 31)
    assert StudyClock.parse("2026-07-01T02:00:00+05:00").today == dt.date(2026, 6, 30)
