"""Market-level and sector-level metrics over time."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from valuescreen.analytics.quotes import with_pe
from valuescreen.config import Limits
from valuescreen.functions.times import truncate_to_day, truncate_to_month
from valuescreen.operators.combining import union_all
from valuescreen.operators.picking import get_max_per_key
from valuescreen.schemas import QUOTE_ORDER

MONTHS_PER_YEAR = 12


def compute_chained_index(quotes: DataFrame, base_level: float = 100.0) -> DataFrame:
    """Compute a monthly chain-linked market cap index per country and sector.

    Each month includes only tickers with a close in both that month and the prior one, under their
    prior classification, so listings, delistings and reclassifications do not move the index.
    """
    classified_quotes = quotes.where("country IS NOT NULL AND sector_disp IS NOT NULL")
    monthly_factors = (
        _pair_consecutive_closes(classified_quotes, "country", "sector_disp")
        .groupBy(
            "prior.country", F.col("prior.sector_disp").alias("sector"), "month_start"
        )
        .agg(
            F.count("*").alias("member_count"),
            F.expr(
                "sum(double(close.market_cap)) / sum(double(prior.market_cap)) month_factor"
            ),
        )
    )
    cumulative_window = Window.partitionBy("country", "sector").orderBy("month_start")
    return monthly_factors.withColumn(
        "index_level", base_level * F.product("month_factor").over(cumulative_window)
    )


def compute_betas(quotes: DataFrame, min_months: int = MONTHS_PER_YEAR) -> DataFrame:
    """Compute each ticker's beta against the equal-weighted market and its annualized volatility.

    Both are based on monthly log changes in market cap.
    """
    returns = _pair_consecutive_closes(quotes).selectExpr(
        "ticker", "month_start", "ln(close.market_cap / prior.market_cap) AS change"
    )
    # One row per calendar month, so small enough to broadcast.
    market_returns = F.broadcast(
        returns.groupBy("month_start").agg(F.avg("change").alias("market"))
    )
    has_market_variance = F.min("market") < F.max("market")
    return (
        returns.join(market_returns, "month_start")
        .groupBy("ticker")
        .agg(
            F.count("*").cast("int").alias("month_count"),
            F.when(has_market_variance, F.regr_slope("change", "market")).alias("beta"),
            (F.stddev_samp("change") * math.sqrt(MONTHS_PER_YEAR)).alias("volatility"),
        )
        .where(F.col("month_count") >= min_months)
    )


def compute_market_breadth(
    quotes: DataFrame, lookback_days: int = 90, limits: Limits = Limits()
) -> DataFrame:
    """Count distinct quoted and low-P/E tickers over a trailing window for each quote date.

    Counts are exact without a distinct count per window. Dates are bucketed into intervals of
    ``lookback_days``. A ticker counts from its first quote in a bucket until ``lookback_days``
    after its last, so two dates per ticker and bucket determine the deltas of a running sum.
    """
    day = F.unix_date(truncate_to_day("fetched_at")).alias("day")
    bucket = F.floor(F.col("day") / lookback_days)
    low_pe_quotes = with_pe(quotes).where(F.col("pe") < limits.max_pe)
    ticker_days = union_all(
        df.select("ticker", day, F.lit(is_cheap).alias("is_cheap"))
        for df, is_cheap in ((quotes, False), (low_pe_quotes, True))
    )
    date_ranges = ticker_days.groupBy(
        "ticker", "is_cheap", bucket.alias("stretch")
    ).agg(F.min("day").alias("first"), F.max("day").alias("last"))
    next_seen_day = F.lead("first").over(
        Window.partitionBy("ticker", "is_cheap").orderBy("stretch")
    )
    # The running sum resets in each bucket, so add the ticker again on the first day of the next
    # bucket and subtract it when its last quote expires or a newer quote supersedes it.
    deltas = date_ranges.withColumn(
        "expiry", F.least(F.col("last") + lookback_days, next_seen_day)
    ).selectExpr(
        "is_cheap",
        f"stack(3, first, 1, int((stretch + 1) * {lookback_days}), 1, expiry, -1) AS (day, step)",
    )
    daily_deltas = (
        union_all([deltas, quotes.select(day)])
        .groupBy("day")
        .agg(
            F.expr("bool_or(step IS NULL) AS has_quotes"),
            F.expr("sum(if(NOT is_cheap, step, 0)) AS quoted"),
            F.expr("sum(if(is_cheap, step, 0)) AS cheap"),
        )
    )
    cumulative_window = Window.partitionBy(bucket).orderBy("day")
    counts = daily_deltas.select(
        F.date_from_unix_date("day").alias("quote_day"),
        F.sum("quoted").over(cumulative_window).alias("quoted_tickers"),
        F.sum("cheap").over(cumulative_window).alias("cheap_tickers"),
        "has_quotes",
    )
    return counts.where("has_quotes").drop("has_quotes")


def _pair_consecutive_closes(quotes: DataFrame, *columns: str) -> DataFrame:
    """Pair each ticker's monthly ``close`` with the ``prior`` month's, dropping unpaired months."""
    valid_quotes = quotes.where("market_cap > 0").withColumn(
        "month_start", truncate_to_month("fetched_at")
    )
    close = F.struct(*QUOTE_ORDER, "market_cap", *columns)
    month_window = Window.partitionBy("ticker").orderBy("month_start")
    is_consecutive = F.lag("month_start").over(month_window) == F.add_months(
        "month_start", -1
    )
    return (
        get_max_per_key(valid_quotes, ["ticker", "month_start"], {"close": close})
        .withColumn("prior", F.when(is_consecutive, F.lag("close").over(month_window)))
        .where("prior IS NOT NULL")
    )
