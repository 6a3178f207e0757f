"""Percentage and rounding helpers. A zero denominator returns null, never an error or NaN.

Stored marts round half away from zero and reports round half to even. Both round the scaled
double rather than its decimal representation, as SQL warehouses and NumPy do, so 97 of 4000 is
2.42 where Spark's `round(x, 2)` would give 2.43.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent(numerator: Column, denominator: Column) -> Column:
    """Return `numerator` as an unrounded percentage of `denominator`."""
    return F.try_divide(numerator * 100.0, denominator)


def round_half_away(value: Column, decimals: int) -> Column:
    """Round a double, with ties rounded away from zero."""
    scale = 10.0**decimals
    return F.round(value * scale) / scale


def round_half_even(value: Column, decimals: int) -> Column:
    """Round a double, with ties rounded to even (banker's rounding)."""
    scale = 10.0**decimals
    return F.rint(value * scale) / scale


def mart_percent(numerator: Column, denominator: Column) -> Column:
    """Return a percentage rounded half away from zero, as stored in marts: 1 of 32 is 3.13."""
    return round_half_away(percent(numerator, denominator), 2)


def report_percent(numerator: Column, denominator: Column) -> Column:
    """Return a percentage rounded half to even, as shown in reports: 1 of 32 is 3.12."""
    return round_half_even(F.try_divide(numerator, denominator) * 100.0, 2)
