"""Column expressions shared by the reports.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them calls back into Python.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# White space removed around status, payment, reason and place names.
_WHITESPACE = " \t\n\r\f\u000b"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: Column | str) -> Column:
    """The value without surrounding white space."""
    return F.trim(col(c), F.lit(_WHITESPACE))


def folded(c: Column | str) -> Column:
    """Trimmed and lower-cased: how enum-like text is compared."""
    return F.lower(trimmed(c))


def status_is(c: Column | str, value: str) -> Column:
    """True where the text, trimmed and ignoring case, equals ``value``."""
    return folded(c) == F.lit(value.strip().lower())


def month_label(c: Column | str) -> Column:
    """Calendar month as ``yyyy-MM`` text."""
    return F.date_format(col(c), "yyyy-MM")


def dec(value: str | int | Decimal, precision: int, scale: int) -> Column:
    """A decimal literal of an exact type (Python floats would make doubles)."""
    return F.lit(Decimal(str(value))).cast(T.DecimalType(precision, scale))


def to_decimal(c: Column, precision: int, scale: int) -> Column:
    return c.cast(T.DecimalType(precision, scale))


def money_zero(precision: int = 22) -> Column:
    return dec("0.00", precision, 2)


def _scaled_integer(c: Column, scale: int) -> Column:
    """A decimal of scale <= ``scale`` as an exact integer count of 10^-scale units."""
    return (col(c) * F.lit(10**scale)).cast(T.DecimalType(38, 0))


def ratio_half_up(num: Column, den: Column, places: int = 2, times: int = 1,
                  num_scale: int = 0, den_scale: int = 0) -> Column:
    """``round(times * num / den, places)``, halves away from zero, computed exactly.

    Both operands are turned into integers (``num_scale`` and ``den_scale`` are
    their decimal places) and the rounding is done with integer division, so
    no intermediate decimal or double rounding can move a half-way result.
    Null when the denominator is zero or either side is null. Returns
    ``decimal(20, places)``.
    """
    n = _scaled_integer(num, num_scale)
    d = _scaled_integer(den, den_scale)
    # value * 10^places = times * 10^places * n / d, rescaled for the operand scales.
    shift = places + den_scale - num_scale
    factor = times * 10**shift if shift >= 0 else times
    n_big = F.abs(n) * F.lit(factor).cast(T.DecimalType(38, 0))
    d_big = F.abs(d) * (F.lit(10 ** (-shift)).cast(T.DecimalType(38, 0)) if shift < 0 else F.lit(1))
    d_big = d_big.cast(T.DecimalType(38, 0))
    q = (n_big * 2 + d_big).cast(T.DecimalType(38, 0))
    units = F.call_function("div", q, (d_big * 2).cast(T.DecimalType(38, 0)))
    sign = (F.signum(n) * F.signum(d)).cast(T.LongType())
    hundredths = (units * sign).cast(T.DecimalType(20, 0))
    result = hundredths / F.lit(10**places).cast(T.DecimalType(20, 0))
    return F.when(d == 0, F.lit(None)).otherwise(result.cast(T.DecimalType(20, places)))


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as a double, null when the denominator is zero or null."""
    return F.try_divide(num.cast(T.DoubleType()), den.cast(T.DoubleType()))
