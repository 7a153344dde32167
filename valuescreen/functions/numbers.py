"""Null- and NaN-aware arithmetic, and the screen's three modes of rounding to cents.

The modes differ only near a tie, but the growth formula amplifies a one-cent difference in an EPS
mean enough to change a test result, so each column always uses the same mode:

    value   round_exact   round_scaled   round_half_up
    2.675   2.67          2.68           2.68
    1.005   1.0           1.0            1.01
    0.125   0.12          0.12           0.13
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_exact(value: Column) -> Column:
    """Round the exact binary value to 2 decimal places, half to even.

    Scaling by 100 is unreliable only when the product is exactly a tie or exceeds double
    precision. Only those values fall back to the slower decimal formatting path.
    """
    cents = value * 100
    rounded_cents = F.rint(cents)
    use_fast_path = (F.abs(cents - rounded_cents) < 0.5) & (F.abs(cents) < 2.0**52)
    fallback = F.call_function("format_number", value, F.lit("0.00")).try_cast("double")
    return F.when(use_fast_path, rounded_cents / 100).otherwise(fallback)


def round_scaled(value: Column) -> Column:
    """Multiply by 100, round half to even and divide by 100."""
    return F.rint(value * 100) / 100


def round_half_up(value: Column) -> Column:
    """Round the shortest decimal representation to 2 places, half away from zero."""
    return F.round(value, 2)


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null."""
    return F.nanvl(value, F.lit(None))


def null_to_nan(value: Column | str) -> Column:
    """Replace null with NaN."""
    return F.coalesce(value, F.lit(math.nan))


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < math.inf, value)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return the quotient if the denominator is positive, otherwise null."""
    return F.when(denominator > 0, F.try_divide(numerator, denominator))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to the range ``[low, high]``, preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)
