"""Exact decimal arithmetic for reported measures.

Money is summed as decimals, so sums do not depend on partition order. Ratios (shares,
growth, averages, moving averages) are formed as integer fractions and rounded half away
from zero in one step, so a result never depends on an intermediate rounding: a true value
of ``x.xx5`` always rounds up in magnitude and ``x.xx49999`` always rounds down.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGRAL = "decimal(38,0)"
MEASURE_TYPE = "decimal(20,2)"


def money_units(col: Column, scale: int = 2) -> Column:
    """A decimal amount with ``scale`` places as an integer count of its smallest unit (cents)."""
    return (col * F.lit(10**scale)).cast(INTEGRAL)


def round_money(col: Column, places: int = 2, out_type: str = MEASURE_TYPE) -> Column:
    """Round a decimal half away from zero and give it the reported type."""
    return F.round(col, places).cast(out_type)


def floor_div(a: Column, b: Column) -> Column:
    """``a div b`` for non-negative integral columns, exact at any magnitude ``decimal(38,0)`` holds.

    ``a - a % b`` is a multiple of ``b``, so the decimal quotient is an exact integer.
    """
    a = a.cast(INTEGRAL)
    b = b.cast(INTEGRAL)
    return ((a - a % b) / b).cast(INTEGRAL)


def round_ratio(num: Column, den: Column, places: int = 2, out_type: str | None = None) -> Column:
    """``num / den`` rounded half away from zero to ``places`` decimals, computed exactly.

    ``num`` and ``den`` must be integral (longs or integral decimals). The result is NULL when
    either is NULL or ``den`` is 0. With ``A = num * 10^places`` the rounded magnitude is
    ``(2|A| + |den|) div (2|den|)``, which is exact integer arithmetic.
    """
    out_type = out_type or f"decimal(20,{places})"
    a = (num.cast(INTEGRAL) * F.lit(10**places)).cast(INTEGRAL)
    d = den.cast(INTEGRAL)
    safe_d = F.when(d != 0, d)
    q = floor_div(F.abs(a) * 2 + F.abs(safe_d), F.abs(safe_d) * 2)
    signed = F.when((a < 0) != (safe_d < 0), -q).otherwise(q)
    return (signed * F.lit(Decimal(1).scaleb(-places))).cast(out_type)
