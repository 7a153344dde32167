"""Screening rules: the eligibility flag, the ten pass/fail tests and the score.

A rule evaluates to null when a required input is null. A null scores no points, but reports can
still distinguish it from a failure. Rules never filter out rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valuescreen.config import Limits
from valuescreen.schemas import EPS_COLUMNS

TESTS = (
    "test0",
    "test1",
    "test2_1",
    "test2_2",
    "test3",
    "test4",
    "test5",
    "test6",
    "test7",
    "test8",
)
RULES = ("preconditions", *TESTS)


def quote_preconditions(limits: Limits = Limits()) -> Column:
    """Return whether P/E, P/B, market cap and dividend yield meet the eligibility thresholds."""
    return (
        (F.col("pe") < limits.eligible_pe)
        & (F.col("pb") < limits.eligible_pb)
        & (F.col("market_cap_bn") >= limits.eligible_market_cap_bn)
        & (F.col("dividend_yield_pct") > limits.eligible_yield_pct)
    )


def snapshot_preconditions(limits: Limits = Limits()) -> Column:
    """Return whether EPS growth and long-term debt to equity meet the eligibility thresholds."""
    is_growing = F.col("eps_growth_5y_pct") >= limits.eligible_growth_5y_pct
    return is_growing & (F.col("lt_debt_equity") < limits.eligible_debt_equity)


def preconditions(limits: Limits = Limits()) -> Column:
    """Combine all six eligibility conditions: false if any fails, else null if any is null."""
    return quote_preconditions(limits) & snapshot_preconditions(limits)


def count_bad_eps_years() -> Column:
    """Count how many of the ten years have a negative, null or NaN EPS. Zero is not counted."""
    eps_array = f"array({', '.join(EPS_COLUMNS)})"
    return F.expr(
        f"size(filter({eps_array}, eps -> eps IS NULL OR isnan(eps) OR eps < 0))"
    )


def has_long_dividend_record(year: int | Column, limits: Limits = Limits()) -> Column:
    """Return whether the dividend record is long enough in ``year``; false with no actions."""
    dividend_years = year - F.col("dividends_since")
    return F.coalesce(dividend_years >= limits.min_dividend_years, F.lit(False))


def build_year_independent_tests(limits: Limits = Limits()) -> dict[str, Column]:
    """Build the nine tests that need no screening year and so can be rerun on stored results."""
    return {
        "test0": F.col("pretax_income_m") >= limits.min_pretax_income_m,
        "test1": F.col("revenue_m") >= limits.min_revenue_m,
        "test2_1": F.col("current_ratio") >= limits.min_current_ratio,
        "test2_2": F.col("long_term_debt_m") < F.col("net_current_assets_m"),
        "test3": count_bad_eps_years() == 0,
        "test5": F.col("growth_pct") >= limits.min_growth_pct,
        "test6": F.col("pe") < limits.max_pe,
        "test7": F.col("price_to_assets") < limits.max_price_to_assets,
        "test8": F.col("margin_of_safety") > limits.min_margin_of_safety,
    }


def count_passed_tests() -> Column:
    """Count the tests passed, from 0 to 10. The preconditions are not included."""
    return F.expr(" + ".join(f"if({test}, 1, 0)" for test in TESTS))


def with_score(
    valued: DataFrame, year: int | Column, limits: Limits = Limits()
) -> DataFrame:
    """Add ``preconditions``, the ten tests and ``test_points``."""
    rule_columns = {
        "preconditions": preconditions(limits),
        "test4": has_long_dividend_record(year, limits),
        **build_year_independent_tests(limits),
    }
    return valued.withColumns(rule_columns).withColumn(
        "test_points", count_passed_tests()
    )
