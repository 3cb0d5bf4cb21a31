"""Exact rounding helpers.

Amounts are stored as whole baht, and every fractional value is rounded half
away from zero (10.5 -> 11, -2.5 -> -3), the rule a typed ``int`` column
applies on insert.  Spark's ``round`` on a double already rounds half away
from zero; for averages we avoid floating point altogether and round the
exact rational ``num / den`` with integer arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_away(col: Column | str) -> Column:
    """Round a double half away from zero to a whole number (still double)."""
    return F.round(_col(col), 0)


def to_int(col: Column | str) -> Column:
    """Round half away from zero and store as ``int``."""
    return round_half_away(col).cast("int")


def exact_div(a: Column, b: Column) -> Column:
    """Floor division of a non-negative long by a positive long, as long.

    ``a - a mod b`` is an exact multiple of ``b``; dividing it as decimals
    keeps the result exact for every long.
    """
    multiple = (a - F.pmod(a, b)).cast("decimal(38,0)")
    return (multiple / b.cast("decimal(38,0)")).cast("long")


def ratio_round_half_away(num: Column | str, den: Column | str) -> Column:
    """``num / den`` rounded half away from zero, for integral ``num`` and ``den > 0``."""
    num = _col(num).cast("long")
    den = _col(den).cast("long")
    magnitude = exact_div(F.abs(num) * 2 + den, den * 2)
    return F.when(num < 0, -magnitude).otherwise(magnitude)
