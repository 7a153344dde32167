"""Enrich quotes with split adjustments and trailing dividends.

Quotes are never joined directly to corporate actions. Each ticker's distinct quote dates are
unioned with its actions into a daily timeline, window functions run over it, and the results are
joined back on ticker and day. Including the day in the join key reduces skew from hot tickers.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from valuescreen.functions.times import truncate_to_day
from valuescreen.operators.combining import union_all


def get_dividend_payments(actions: DataFrame) -> DataFrame:
    """Return positive dividends without exact duplicates. Distinct same-day rows are all kept."""
    return (
        actions.where("dividend > 0")
        .distinct()
        .select("ticker", "action_date", "dividend")
    )


def adjust_for_splits(quotes: DataFrame, actions: DataFrame) -> DataFrame:
    """Add ``split_factor``, the product of all later split ratios, and ``adjusted_price``.

    Splits on the quote date are excluded because the price already reflects them.
    """
    split_factors = _apply_timeline_windows(
        _get_quote_days(quotes), _get_daily_splits(actions), _split_factor_columns()
    )
    return _with_adjusted_price(
        _join_by_day(quotes, split_factors.where("split_factor IS NOT NULL"))
    )


def adjust_closes_for_splits(closes: DataFrame, actions: DataFrame) -> DataFrame:
    """Like ``adjust_for_splits``, but avoids the join. Use only with a few quotes per ticker."""
    dated_closes = closes.withColumn("day", truncate_to_day("fetched_at"))
    return _with_adjusted_price(
        _apply_timeline_windows(
            dated_closes, _get_daily_splits(actions), _split_factor_columns()
        )
    )


def with_trailing_dividends(
    quotes: DataFrame, actions: DataFrame, lookback_days: int = 365
) -> DataFrame:
    """Like ``adjust_for_splits``, but also add trailing ``payment_count`` and ``dividends_paid``.

    Both cover the ``lookback_days`` days up to and including the quote date.
    """
    payments_by_day = get_dividend_payments(actions).groupBy(
        "ticker", F.col("action_date").alias("day")
    )
    daily_dividends = payments_by_day.agg(
        F.count("*").alias("payments"), F.sum("dividend").alias("paid")
    )
    trailing_window = (
        Window.partitionBy("ticker")
        .orderBy(F.unix_date("day"))
        .rangeBetween(1 - lookback_days, 0)
    )
    timeline = _apply_timeline_windows(
        _get_quote_days(quotes),
        union_all([_get_daily_splits(actions), daily_dividends]),
        {
            "payment_count": F.coalesce(
                F.sum("payments").over(trailing_window), F.lit(0)
            ),
            "dividends_paid": F.coalesce(
                F.sum("paid").over(trailing_window), F.lit(0.0)
            ),
            **_split_factor_columns(),
        },
    )
    return _with_adjusted_price(_join_by_day(quotes, timeline))


def _get_daily_splits(actions: DataFrame) -> DataFrame:
    """Return the largest positive split ratio per ticker and day."""
    splits_by_day = actions.where("split_ratio > 0").groupBy(
        "ticker", F.col("action_date").alias("day")
    )
    return splits_by_day.agg(F.max("split_ratio").alias("split_ratio"))


def _split_factor_columns() -> dict[str, Column]:
    descending_window = Window.partitionBy("ticker").orderBy(F.unix_date("day").desc())
    later_days_window = descending_window.rangeBetween(Window.unboundedPreceding, -1)
    return {"split_factor": F.product("split_ratio").over(later_days_window)}


def _get_quote_days(quotes: DataFrame) -> DataFrame:
    return quotes.select(
        "ticker", truncate_to_day("fetched_at").alias("day")
    ).distinct()


def _apply_timeline_windows(
    df: DataFrame, events: DataFrame, window_columns: Mapping[str, Column]
) -> DataFrame:
    timeline = union_all([df.withColumn("_is_row", F.lit(True)), events])
    return (
        timeline.withColumns(window_columns)
        .where("_is_row")
        .select(*df.columns, *window_columns)
    )


def _join_by_day(quotes: DataFrame, daily_values: DataFrame) -> DataFrame:
    return quotes.withColumn("day", truncate_to_day("fetched_at")).join(
        daily_values, ["ticker", "day"], "left"
    )


def _with_adjusted_price(quotes: DataFrame) -> DataFrame:
    quotes_with_factor = quotes.withColumn(
        "split_factor", F.coalesce("split_factor", F.lit(1.0))
    )
    return quotes_with_factor.withColumn(
        "adjusted_price", F.try_divide("current_price", "split_factor")
    )
