"""Lenient numbers and half-even rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WHITESPACE = " \t\n\r\f\u000b"
_INFINITE = r"^(?i)[+-]?inf(inity)?$"


def strip_ws(c: Column) -> Column:
    """Trim leading and trailing white space of any kind."""
    return F.btrim(c, F.lit(_WHITESPACE))


def lenient_decimal(c: Column) -> Column:
    """Trimmed text read as a decimal number (sign, fraction, exponent;
    ``Inf`` is infinite). Blank, ``NaN``, ``N/A`` and other text give null.

    Only digits, signs, points and exponent marks may appear, which rules out
    the suffixes and special words a plain cast would accept (``17d``,
    ``NaN``, hex); within those characters the cast accepts exactly the
    decimal grammar.
    """
    t = strip_ws(c)
    return (
        F.when(~t.rlike(r"[^0-9eE+.\-]"), t.try_cast("double"))
        .when(t.rlike(_INFINITE), F.when(t.startswith("-"), F.lit(float("-inf"))).otherwise(F.lit(float("inf"))))
    )


def round_half_even(x: Column, digits: int = 0) -> Column:
    """Round to ``digits`` decimals, ties to even; ``+ 0.0`` clears negative zero."""
    scale = float(10**digits)
    if digits == 0:
        return F.rint(x) + F.lit(0.0)
    return F.rint(x * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def percent_text(x: Column) -> Column:
    """A percentage rounded half-even to one decimal, with no trailing ``.0``,
    followed by ``%`` (``'16.7%'``, ``'50%'``)."""
    r = round_half_even(x, 1)
    txt = F.format_string("%.1f", r)
    return F.concat(F.regexp_replace(txt, r"\.0$", ""), F.lit("%"))


def _scaled_exactly(x: Column, scale: float) -> tuple[Column, Column]:
    """``x * scale`` as a double ``p`` plus the rounding error ``err`` of that
    product (Dekker's error-free product with a Veltkamp split), so that
    ``p + err`` is the exact product."""
    p = x * F.lit(scale)
    c = x * F.lit(134217729.0)
    hi = c - (c - x)
    lo = x - hi
    err = (hi * F.lit(scale) - p) + lo * F.lit(scale)
    return p, err


def fixed_decimals(x: Column, digits: int = 1) -> Column:
    """``x`` printed with ``digits`` decimals as C's ``printf`` prints it: the
    double's exact binary value is rounded, exact ties go to even."""
    scale = float(10**digits)
    p, err = _scaled_exactly(x, scale)
    below = F.floor(p)
    on_tie = p == below + F.lit(0.5)
    q = (
        F.when(on_tie & (err > 0), below + F.lit(1.0))
        .when(on_tie & (err < 0), below)
        .otherwise(F.rint(p))
    )
    return F.format_string(f"%.{digits}f", q / F.lit(scale) + F.lit(0.0))


def fixed1(x: Column) -> Column:
    """A number printed with one decimal, as C's ``%.1f`` prints it."""
    return fixed_decimals(x, 1)
