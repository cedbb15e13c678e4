"""Random strings: the column parsers agree with plain-Python renderings."""

from __future__ import annotations

import datetime as dt
import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cohortlens.functions.numbers import lenient_decimal
from cohortlens.functions.times import iso_date_prefix, mdy_time

NUMBER_ALPHABET = "0123456789+-.eE dNaInf\t/x"
DECIMAL = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
INFINITE = re.compile(r"[+-]?inf(inity)?", re.IGNORECASE)


def py_decimal(s):
    if s is None:
        return None
    t = s.strip(" \t\n\r\f\v")
    if DECIMAL.fullmatch(t):
        return float(t)
    if INFINITE.fullmatch(t):
        return -math.inf if t.startswith("-") else math.inf
    return None


def py_mdy(s):
    m = re.match(r"(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2}):(\d{1,2})", s or "")
    if not m:
        return None
    mo, d, y, h, mi, sec = (int(g) for g in m.groups())
    try:
        return dt.datetime(y, mo, d, h, mi, sec)
    except ValueError:
        return None


def py_iso_date(s):
    if s is None or not re.fullmatch(r"\d{4}-\d{2}-\d{2}([ T].*)?", s, re.S):
        return None
    try:
        return dt.date.fromisoformat(s[:10])
    except ValueError:
        return None


def _spark_values(spark, values, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[1] for r in df.select("i", fn(F.col("v"))).orderBy("i").collect()]


@settings(max_examples=6, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet=NUMBER_ALPHABET, max_size=8)), min_size=50, max_size=200))
def test_lenient_decimal_matches_python(spark, values):
    got = _spark_values(spark, values, lenient_decimal)
    assert got == [py_decimal(v) for v in values]


DATE_PARTS = st.tuples(
    st.integers(0, 13), st.integers(0, 32), st.integers(1999, 2031), st.integers(0, 25), st.integers(0, 61), st.integers(0, 61), st.booleans()
)


def _mdy_text(parts):
    mo, d, y, h, mi, s, pad = parts
    f = (lambda n: f"{n:02d}") if pad else str
    return f"{f(mo)}/{f(d)}/{y} {f(h)}:{f(mi)}:{f(s)}"


@settings(max_examples=6, deadline=None)
@given(st.lists(st.one_of(DATE_PARTS.map(_mdy_text), st.text(alphabet="0123456789/: T-Z", max_size=22)), min_size=50, max_size=200))
def test_mdy_time_matches_python(spark, values):
    got = _spark_values(spark, values, mdy_time)
    assert got == [py_mdy(v) for v in values]


@settings(max_examples=6, deadline=None)
@given(st.lists(st.one_of(st.dates().map(lambda d: d.isoformat() + " 10:00"), st.text(alphabet="0123456789- T:NA", max_size=16)), min_size=50, max_size=200))
def test_iso_date_prefix_matches_python(spark, values):
    got = _spark_values(spark, values, iso_date_prefix)
    assert got == [py_iso_date(v) for v in values]
