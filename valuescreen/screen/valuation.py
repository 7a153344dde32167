"""Compute intrinsic value from ten years of earnings and compare it with the price.

Each intermediate value is rounded before the next step uses it. A null input or a zero divisor
yields null. Signs are not checked, so negative earnings use the same formulas.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valuescreen.config import EPS_YEARS, Limits
from valuescreen.functions.numbers import round_half_up
from valuescreen.schemas import EPS_COLUMNS


def with_growth(features: DataFrame, mean_years: int = 3) -> DataFrame:
    """Add the mean EPS of the most recent and the oldest years, and the growth between them."""
    mean_columns = {
        "eps_avg_recent": _mean(EPS_COLUMNS[:mean_years]),
        "eps_avg_older": _mean(EPS_COLUMNS[-mean_years:]),
    }
    growth = F.col("eps_avg_recent") - F.col("eps_avg_older")
    growth_pct = F.try_divide(F.col("growth") * 100, "eps_avg_older")
    return (
        features.withColumns(mean_columns)
        .withColumn("growth", round_half_up(growth))
        .withColumn("growth_pct", round_half_up(growth_pct))
    )


def with_intrinsic_value(grown: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Add ``intrinsic_value``: the latest annual EPS times a growth-adjusted multiple."""
    yearly_growth = (F.col("growth_pct") - limits.growth_hurdle_pct) * (1 / EPS_YEARS)
    multiple = limits.base_multiple + limits.growth_slope * yearly_growth
    return grown.withColumn("intrinsic_value", round_half_up(F.col("eps_0") * multiple))


def with_price_verdict(valued: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Add ``margin_of_safety`` (intrinsic value divided by price) and ``max_entry_price``."""
    intrinsic_value = F.col("intrinsic_value")
    price_cap = F.col("eps_ttm") * limits.entry_multiple
    # ``least`` skips nulls, so without this check a null intrinsic value would yield the price cap.
    entry_price = F.when(
        intrinsic_value.isNotNull(), F.least(price_cap, intrinsic_value)
    )
    return valued.withColumns(
        {
            "margin_of_safety": round_half_up(F.try_divide(intrinsic_value, "price")),
            "max_entry_price": round_half_up(entry_price),
        }
    )


def with_valuation(
    features: DataFrame, limits: Limits = Limits(), mean_years: int = 3
) -> DataFrame:
    """Add all seven valuation columns."""
    return (
        features.transform(with_growth, mean_years)
        .transform(with_intrinsic_value, limits)
        .transform(with_price_verdict, limits)
    )


def _mean(columns: Sequence[str]) -> Column:
    """Return the rounded mean of the columns, summed left to right; null if any is null."""
    return round_half_up(F.expr(" + ".join(columns)) / len(columns))
