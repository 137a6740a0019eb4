"""Exact rounding and NULL-strict comparisons as Column expressions.

Averages of money and day counts are rounded from exact integer sums, never
from a floating mean, so a result never depends on summation order or on how
an engine breaks a floating rounding tie.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio_half_away(num: Column, den: Column, decimals: int = 0, num_unit_exp: int = 0) -> Column:
    """``num / den`` rounded half away from zero to ``decimals`` places, as double.

    The numerator's value is ``num * 10**-num_unit_exp`` (so a sum of tenths
    passes ``num_unit_exp=1``); ``num`` times ``10**(decimals - num_unit_exp)``
    must be integral, e.g. a ``decimal(28,2)`` sum with ``decimals=2``. ``den``
    is a positive count; the result is NULL when it is NULL or 0. Only
    integral division is used, so the result is exact.
    """
    if decimals < num_unit_exp:
        raise ValueError("decimals must be at least num_unit_exp")
    units = (F.abs(num) * F.lit(10 ** (decimals - num_unit_exp))).cast("decimal(38,0)")
    den_d = den.cast("decimal(38,0)")
    q = F.call_function("div", units * F.lit(2) + den_d, den_d * F.lit(2)).cast("double")
    signed = F.when(num < 0, -q).otherwise(q)
    return F.when(den.isNull() | (den == 0), F.lit(None).cast("double")).otherwise(
        signed / F.lit(float(10 ** decimals))
    )


def round_half_away(value: Column, decimals: int) -> Column:
    """Round an exact decimal value half away from zero; result double.

    Spark rounds decimals HALF_UP, i.e. half away from zero, exactly.
    """
    return F.round(value, decimals).cast("double")


def strict_least(*cols: Column) -> Column:
    """``least`` that is NULL when any argument is NULL (Spark's skips NULLs)."""
    all_set = cols[0].isNotNull()
    for c in cols[1:]:
        all_set = all_set & c.isNotNull()
    return F.when(all_set, F.least(*cols))


def strict_greatest(*cols: Column) -> Column:
    """``greatest`` that is NULL when any argument is NULL."""
    all_set = cols[0].isNotNull()
    for c in cols[1:]:
        all_set = all_set & c.isNotNull()
    return F.when(all_set, F.greatest(*cols))
