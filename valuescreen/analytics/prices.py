"""Analyses of each company's price history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from valuescreen.analytics.adjustments import adjust_for_splits
from valuescreen.analytics.quotes import (
    deduplicate_quotes,
    filter_priced_quotes,
    with_pe,
)
from valuescreen.functions.times import truncate_to_day
from valuescreen.operators.ordered import OrderedGroups, agg_preceding
from valuescreen.operators.picking import get_earliest_per_key
from valuescreen.schemas import QUOTE_ORDER


def compute_adjusted_prices(quotes: DataFrame, actions: DataFrame) -> DataFrame:
    """Return the split-adjusted price and EPS of every priced quote."""
    unique_quotes = deduplicate_quotes(
        filter_priced_quotes(quotes), "current_price", "trailing_eps"
    )
    return adjust_for_splits(unique_quotes, actions).select(
        "quote_id",
        "ticker",
        "fetched_at",
        "split_factor",
        "adjusted_price",
        F.try_divide("trailing_eps", "split_factor").alias("adjusted_eps"),
    )


def find_price_outliers(
    quotes: DataFrame, actions: DataFrame, max_ratio: float = 5.0, min_quotes: int = 3
) -> DataFrame:
    """Find quotes more than ``max_ratio`` times above or below their ticker's quarterly median.

    Prices are split-adjusted first, so the remaining outliers are mostly unit errors.
    """
    adjusted_quotes = adjust_for_splits(
        deduplicate_quotes(filter_priced_quotes(quotes), "current_price"), actions
    ).select(
        "quote_id",
        "ticker",
        "fetched_at",
        "adjusted_price",
        F.trunc("day", "quarter").alias("quarter"),
    )
    quarterly_groups = OrderedGroups.of(
        adjusted_quotes, ["ticker", "quarter"], ["adjusted_price", "quote_id"]
    )
    price_ratio = F.col("price_ratio")
    return (
        quarterly_groups.numbered()
        .with_median("median_price")
        .rows.withColumn("price_ratio", F.try_divide("adjusted_price", "median_price"))
        .where(
            (F.col("group_size") >= min_quotes)
            & ~price_ratio.between(1 / max_ratio, max_ratio)
        )
        .select(
            "quote_id",
            "ticker",
            "fetched_at",
            "adjusted_price",
            "median_price",
            price_ratio,
        )
    )


def compute_pe_bands(quotes: DataFrame, lookback_days: int = 365) -> DataFrame:
    """Return each quote's P/E with its trailing low, mean and high, excluding the quote date."""
    pe_quotes = deduplicate_quotes(with_pe(quotes), "pe").withColumn(
        "day", truncate_to_day("fetched_at")
    )
    daily_stats = pe_quotes.groupBy("ticker", "day").agg(
        F.count("*").alias("quotes"),
        F.min("pe").alias("low"),
        F.sum("pe").alias("total"),
        F.max("pe").alias("high"),
    )
    trailing_window = (
        Window.partitionBy("ticker")
        .orderBy(F.unix_date("day"))
        .rangeBetween(-lookback_days, -1)
    )
    bands = daily_stats.select(
        "ticker",
        "day",
        F.coalesce(F.sum("quotes").over(trailing_window), F.lit(0)).alias("band_count"),
        F.min("low").over(trailing_window).alias("band_low"),
        F.sum("total").over(trailing_window).alias("band_total"),
        F.max("high").over(trailing_window).alias("band_high"),
    )
    return pe_quotes.join(bands, ["ticker", "day"]).select(
        "quote_id",
        "ticker",
        "pe",
        "band_count",
        "band_low",
        F.try_divide("band_total", "band_count").alias("band_mean"),
        "band_high",
        (F.col("pe") < F.col("band_low")).alias("new_low"),
    )


def compute_max_drawdowns(quotes: DataFrame) -> DataFrame:
    """Compute each ticker's maximum market cap drawdown with its peak, trough and recovery times.

    Quotes are grouped into episodes keyed by the latest preceding quote at the running maximum.
    An episode therefore ends with the quote that regains the peak, so one aggregation per episode
    finds both the trough and the recovery.
    """
    unique_quotes = deduplicate_quotes(quotes.where("market_cap > 0"), "market_cap")
    series = OrderedGroups.of(unique_quotes, ["ticker"], QUOTE_ORDER).with_running(
        episode=agg_preceding(F.max, F.struct("market_cap", *QUOTE_ORDER)),
        first_at_peak=agg_preceding(
            F.min, F.struct(-F.col("market_cap"), "fetched_at")
        ),
    )
    market_cap = F.col("market_cap")
    peak_cap = F.col("episode.market_cap")
    trough_candidate = F.struct(
        (market_cap / F.greatest(market_cap, peak_cap)).alias("ratio"), *QUOTE_ORDER
    )
    episodes = series.rows.groupBy("ticker", "episode").agg(
        F.min(trough_candidate).alias("trough"),
        F.min("first_at_peak.fetched_at").alias("peak_at"),
        F.min(F.when(market_cap >= peak_cap, F.col("fetched_at"))).alias(
            "recovered_at"
        ),
    )
    has_drawdown = F.col("trough.ratio") < 1
    return get_earliest_per_key(
        episodes.drop("episode"), ["ticker"], ["trough"]
    ).select(
        "ticker",
        F.col("trough.ratio").alias("trough_ratio"),
        F.when(has_drawdown, F.col("peak_at")).alias("peak_at"),
        F.when(has_drawdown, F.col("trough.fetched_at")).alias("trough_at"),
        F.when(has_drawdown, F.col("recovered_at")).alias("recovered_at"),
    )
