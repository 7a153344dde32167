"""Backtest scores against forward returns. ``scores`` comes from ``backfill.screen_at_cutoffs``."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from valuescreen.analytics.adjustments import (
    get_dividend_payments,
    adjust_closes_for_splits,
)
from valuescreen.analytics.quotes import filter_priced_quotes
from valuescreen.analytics.reports import HIGH_SCORE_THRESHOLD
from valuescreen.functions.times import add_months
from valuescreen.operators.as_of import Observations, get_max_at_cutoffs
from valuescreen.operators.combining import union_all
from valuescreen.operators.ordered import OrderedGroups, middle_value
from valuescreen.schemas import QUOTE_ORDER
from valuescreen.session import create_local_dataframe
from valuescreen.sources.tables import Sources

NOT_SCORED = -1


def with_growth_factor(
    scores: DataFrame, sources: Sources, cutoffs: Sequence[date], months: int
) -> DataFrame:
    """Add ``growth_factor``, the gross return with dividends over ``months`` from ``as_of``.

    Each date uses the last split-adjusted price quoted before it. Tickers that stop being quoted
    keep their last price to avoid survivorship bias. Rows without a price at ``as_of`` are
    dropped.
    """
    price_dates = sorted(
        {*cutoffs, *(add_months(cutoff, months) for cutoff in cutoffs)}
    )
    close_columns = {"close": F.struct(*QUOTE_ORDER, "current_price")}
    observations = Observations(
        filter_priced_quotes(sources.quotes), "fetched_at", close_columns
    )
    closes = get_max_at_cutoffs([observations], "ticker", price_dates).select(
        "ticker", "as_of", "close.*"
    )
    prices = (
        adjust_closes_for_splits(closes, sources.actions)
        .groupBy("ticker")
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct("as_of", "adjusted_price"))
            ).alias("price")
        )
        .select("*", F.explode(F.lit(list(cutoffs))).alias("as_of"))
        .select(
            "ticker",
            "as_of",
            F.try_element_at("price", "as_of").alias("_cost"),
            F.try_element_at("price", F.add_months("as_of", months)).alias("_proceeds"),
        )
        .where("_cost IS NOT NULL")
    )
    payment_date = F.col("action_date")
    holding_period_starts = F.filter(
        F.lit(list(cutoffs)),
        lambda start: (start <= payment_date)
        & (payment_date < F.add_months(start, months)),
    )
    dividends = (
        get_dividend_payments(
            sources.actions.where(payment_date.between(price_dates[0], price_dates[-1]))
        )
        .withColumn("as_of", F.explode(holding_period_starts))
        .groupBy("ticker", "as_of")
        .agg(F.sum("dividend").alias("_paid"))
    )
    growth_factors = prices.join(dividends, ["ticker", "as_of"], "left").selectExpr(
        "ticker",
        "as_of",
        "try_divide(_proceeds + zeroifnull(_paid), _cost) AS growth_factor",
    )
    # Force a sort-merge join: Spark's size estimates miss the per-cutoff explode on both sides,
    # so it might otherwise choose a broadcast join.
    return scores.join(growth_factors.hint("merge"), ["ticker", "as_of"])


def aggregate_returns_by_score(scored_returns: DataFrame) -> DataFrame:
    """Compute the mean and exact median ``growth_factor`` for each cutoff and score."""
    group_keys = ["as_of", "test_points"]
    order_by = ["growth_factor", "ticker"]
    return (
        OrderedGroups.of(
            scored_returns.select(*group_keys, *order_by), group_keys, order_by
        )
        .numbered()
        .rows.groupBy(*group_keys)
        .agg(
            F.count("*").alias("ticker_count"),
            F.avg("growth_factor").alias("mean_factor"),
            F.avg(middle_value("growth_factor")).alias("median_factor"),
        )
    )


def count_score_transitions(scores: DataFrame, cutoffs: Sequence[date]) -> DataFrame:
    """Count the tickers in each score transition between consecutive cutoffs."""
    transitions = _with_previous_value(scores, "test_points", cutoffs).where(
        F.col("as_of") > min(cutoffs)
    )
    counts = transitions.groupBy(
        "as_of",
        F.coalesce("previous", F.lit(NOT_SCORED)).alias("from_points"),
        F.coalesce("test_points", F.lit(NOT_SCORED)).alias("to_points"),
    ).agg(F.count("*").alias("ticker_count"))
    from_score_total = F.sum("ticker_count").over(
        Window.partitionBy("as_of", "from_points")
    )
    return counts.withColumn("fraction", F.col("ticker_count") / from_score_total)


def simulate_portfolio(
    scored_returns: DataFrame,
    cutoffs: Sequence[date],
    min_points: int = HIGH_SCORE_THRESHOLD,
) -> DataFrame:
    """Compute turnover and wealth per cutoff for an equal-weighted portfolio of high scorers.

    Each ``growth_factor`` in ``scored_returns`` must cover the period up to the next cutoff.
    Periods with no holdings leave wealth unchanged. Transaction costs are ignored.
    """
    # A plain filter would be pushed down below the scoring projection and score every row twice.
    factor_if_held = F.when(F.col("test_points") >= min_points, F.col("growth_factor"))
    holdings = scored_returns.withColumn("growth_factor", factor_if_held).where(
        "growth_factor IS NOT NULL"
    )
    cutoff_array = F.lit(sorted(cutoffs))
    cutoffs_df = create_local_dataframe(
        scored_returns.sparkSession, "as_of date", zip(cutoffs)
    )
    periods = (
        union_all(
            [_with_previous_value(holdings, "growth_factor", cutoffs), cutoffs_df]
        )
        .groupBy(F.col("as_of").alias("start"))
        .agg(
            F.struct(
                F.count("growth_factor").alias("holdings"),
                F.count_if(F.isnotnull("growth_factor") & F.isnull("previous")).alias(
                    "bought"
                ),
                F.count_if(F.isnull("growth_factor") & F.isnotnull("previous")).alias(
                    "sold"
                ),
                F.coalesce(F.avg("growth_factor"), F.lit(1.0)).alias("quarter_factor"),
            ).alias("period")
        )
    )
    # Wealth is a cumulative product: each period contributes to its own cutoff and all later ones.
    remaining_cutoffs = F.filter(cutoff_array, lambda cutoff: cutoff >= F.col("start"))
    return (
        periods.withColumn("as_of", F.explode(remaining_cutoffs))
        .groupBy("as_of")
        .agg(
            F.max_by("period", "start").alias("own"),
            F.product("period.quarter_factor").alias("wealth"),
        )
        .select("as_of", "own.*", "wealth")
    )


def _with_previous_value(
    df: DataFrame, column: str, cutoffs: Sequence[date]
) -> DataFrame:
    """Return ``column`` and its ``previous`` value per ticker and cutoff, where either exists."""
    next_cutoff = F.array_min(
        F.filter(F.lit(list(cutoffs)), lambda cutoff: cutoff > F.col("as_of"))
    )
    stacked = df.withColumn("next", next_cutoff).selectExpr(
        "ticker",
        f"stack(2, as_of, {column}, NULL, next, NULL, {column}) AS (as_of, {column}, previous)",
    )
    return (
        stacked.where("as_of IS NOT NULL")
        .groupBy("ticker", "as_of")
        .agg(F.max(column).alias(column), F.max("previous").alias("previous"))
    )
