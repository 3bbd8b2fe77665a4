"""Arithmetic of the alert rules, safe against zero divisors."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio_above(high: Column, low: Column, threshold: float) -> Column:
    """``(high - low) / low > threshold`` in double arithmetic.

    A zero or null ``low`` gives null (never true) instead of raising.
    """
    return F.try_divide(high - low, low) > F.lit(float(threshold))


def pct_change(before: Column, after: Column) -> Column:
    """``(after - before) / before * 100``, rounded half up to two places.

    Spark rounds the shortest decimal form of the double, so 1.005 gives
    1.01. A zero divisor gives null.
    """
    return F.round(F.try_divide(after - before, before) * F.lit(100.0), 2)


def exceeds_multiple(value: Column, n: Column, total: Column, factor: float) -> Column:
    """``value * n > factor * total`` compared exactly, in decimals.

    This is ``value > factor * (total / n)`` without the rounding of the mean,
    so a tie never fires.
    """
    f = Decimal(str(factor))
    as_dec = "decimal(20,0)"
    return value.cast(as_dec) * n.cast(as_dec) > F.lit(f) * total.cast(as_dec)
