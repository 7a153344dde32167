"""Analyses of annual earnings reports."""

from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valuescreen.analytics.quotes import deduplicate_quotes
from valuescreen.config import EPS_YEARS, Limits
from valuescreen.functions.numbers import safe_divide
from valuescreen.functions.text import leading_year
from valuescreen.operators.as_of import Observations, join_as_of
from valuescreen.operators.picking import get_top_n_per_key
from valuescreen.schemas import EPS_COLUMNS, QUOTE_ORDER
from valuescreen.screen.facts import (
    parse_earnings_reports,
    build_eps_by_year,
    report_version,
    deduplicate_yearly_reports,
)
from valuescreen.screen.features import with_eps_history
from valuescreen.screen.rules import count_bad_eps_years
from valuescreen.screen.valuation import with_growth, with_intrinsic_value


def build_ten_year_history(earnings: DataFrame, year: int) -> DataFrame:
    """Return each reporting ticker's rounded EPS for ``year`` and the nine preceding years."""
    return with_eps_history(build_eps_by_year(earnings), year).select(
        "ticker", *EPS_COLUMNS
    )


def build_rolling_histories(earnings: DataFrame) -> DataFrame:
    """Return the ten-year EPS history ending in each ``fiscal_year`` a ticker has reported."""
    ticker_years = build_eps_by_year(earnings).withColumn(
        "fiscal_year", F.explode(F.map_keys("eps_by_year"))
    )
    return with_eps_history(ticker_years, F.col("fiscal_year")).drop("eps_by_year")


def compute_yearly_valuations(
    earnings: DataFrame, limits: Limits = Limits()
) -> DataFrame:
    """Compute each ticker's earnings-based intrinsic value as of every reported fiscal year."""
    return with_intrinsic_value(
        with_growth(build_rolling_histories(earnings)), limits
    ).select(
        "ticker",
        "fiscal_year",
        "eps_0",
        "eps_avg_recent",
        "eps_avg_older",
        "growth_pct",
        "intrinsic_value",
        count_bad_eps_years().alias("bad_eps_years"),
    )


def get_latest_reports(
    earnings: DataFrame, year: int, num_reports: int = EPS_YEARS
) -> DataFrame:
    """Return each ticker's latest ``num_reports`` reports up to ``year``, skipping missing years."""
    reports = deduplicate_yearly_reports(earnings).where(F.col("fiscal_year") <= year)
    return get_top_n_per_key(
        reports, ["ticker"], [F.desc("fiscal_year")], num_reports
    ).select(
        "ticker",
        "fiscal_year",
        "place",
        (year - F.col("fiscal_year")).alias("years_back"),
        "fiscal_date_ending",
        "eps",
    )


def compute_earnings_stability(earnings: DataFrame, year: int) -> DataFrame:
    """Compute EPS trend and stability metrics for the ten years up to ``year``.

    Tickers need at least two years of data. ``median_slope`` is the Theil-Sen estimate, which is
    robust to a single outlier year. It is the lower median of up to 45 pairwise slopes, computed
    within each ticker's row.
    """
    slopes_sql = ", ".join(
        f"({EPS_COLUMNS[newer]} - {EPS_COLUMNS[older]}) / {older - newer}"
        for newer, older in combinations(range(EPS_YEARS), 2)
    )
    eps_history = [F.col(name) for name in EPS_COLUMNS]
    return (
        build_ten_year_history(earnings, year)
        .withColumn("slopes", F.expr(f"sort_array(array_compact(array({slopes_sql})))"))
        .select(
            "ticker",
            _count_true([eps.isNotNull() for eps in eps_history]).alias("year_count"),
            _count_true([eps < 0 for eps in eps_history]).alias("loss_years"),
            _count_true([eps < prior for eps, prior in pairwise(eps_history)]).alias(
                "down_years"
            ),
            F.expr("get(slopes, int((size(slopes) - 1) DIV 2)) AS median_slope"),
            F.least(
                *(safe_divide(eps, prior) for eps, prior in pairwise(eps_history))
            ).alias("worst_ratio"),
        )
        .where("year_count >= 2")
    )


def with_point_in_time_eps(quotes: DataFrame, earnings: DataFrame) -> DataFrame:
    """As-of join each quote to the latest annual EPS known at its fetch time.

    A restatement of an older year never supersedes a more recent fiscal year.
    """
    reports = parse_earnings_reports(earnings).where("eps IS NOT NULL")
    report_observations = Observations(
        reports, "fetched_at", {"report": report_version()}
    )
    joined = join_as_of(
        deduplicate_quotes(quotes, "current_price"),
        "ticker",
        QUOTE_ORDER,
        report_observations,
    )
    price = F.col("current_price")
    eps = F.col("report.eps")
    return joined.rows.select(
        "quote_id",
        "ticker",
        "fetched_at",
        leading_year(F.col("report.fiscal_date_ending")).alias("fiscal_year"),
        eps.alias("annual_eps"),
        F.col("report.fetched_at").alias("known_at"),
        F.when(price > 0, safe_divide(price, eps)).alias("annual_pe"),
    )


def _count_true(conditions: list[Column]) -> Column:
    return F.size(F.filter(F.array(*conditions), lambda condition: condition))
