"""Dividend analytics based on actual payments rather than quoted yields."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from valuescreen.analytics.adjustments import (
    get_dividend_payments,
    adjust_closes_for_splits,
    with_trailing_dividends,
)
from valuescreen.analytics.quotes import deduplicate_quotes, filter_priced_quotes
from valuescreen.config import Limits
from valuescreen.operators.picking import get_max_per_key
from valuescreen.operators.rates import with_yearly_factor
from valuescreen.schemas import QUOTE_ORDER
from valuescreen.screen.facts import action_facts
from valuescreen.screen.features import with_dividend_record
from valuescreen.screen.rules import has_long_dividend_record

DAYS_PER_YEAR = 365


def find_dividend_streaks(
    actions: DataFrame, year: int, limits: Limits = Limits()
) -> DataFrame:
    """Summarize each ticker's consecutive dividend years up to ``year``, with the screen's result.

    The screen's dividend test ignores years without a payment and resets at every split; this
    report shows where that changes the result. Ties for the longest streak go to the latest one.
    """
    fact_columns = action_facts()
    is_paid = (F.col("dividend") > 0) & (F.col("year") <= year)
    actions_with_year = actions.withColumn("year", F.year("action_date"))
    yearly_facts = get_max_per_key(
        actions_with_year, ["ticker", "year"], {"paid": is_paid, **fact_columns}
    )

    year_window = Window.partitionBy("ticker").orderBy("year")
    paid_year = F.when(F.col("paid"), F.col("year"))
    is_streak_start = ~F.lag(paid_year).over(year_window).eqNullSafe(paid_year - 1)
    streaks = (
        yearly_facts.withColumn("start", F.when(is_streak_start, paid_year))
        .withColumn("start", F.max("start").over(year_window))
        .withColumn("length", paid_year - F.col("start") + 1)
    )
    streak_stats = streaks.groupBy("ticker").agg(
        F.count("length").cast("int").alias("paid_years"),
        F.max(F.when(F.col("paid"), F.struct("length", "start"))).alias("longest"),
        F.max(F.when(paid_year == year, F.col("length")).otherwise(0)).alias(
            "current_run"
        ),
        *(F.max(name).alias(name) for name in fact_columns),
    )
    return with_dividend_record(streak_stats).select(
        "ticker",
        "paid_years",
        F.coalesce("longest.length", F.lit(0)).alias("longest_run"),
        F.col("longest.start").alias("longest_from"),
        "current_run",
        (F.col("current_run") >= limits.min_dividend_years).alias("unbroken_twenty"),
        has_long_dividend_record(year, limits).alias("test4"),
    )


def compute_trailing_yields(quotes: DataFrame, actions: DataFrame) -> DataFrame:
    """Compute each priced quote's trailing 12-month dividend yield, alongside the quoted yield."""
    unique_quotes = deduplicate_quotes(
        filter_priced_quotes(quotes), "current_price", "dividend_yield"
    )
    return with_trailing_dividends(unique_quotes, actions, DAYS_PER_YEAR).select(
        "quote_id",
        "ticker",
        "payment_count",
        "dividends_paid",
        F.try_divide("dividends_paid", "adjusted_price").alias("paid_yield"),
        F.col("dividend_yield").alias("quoted_yield"),
    )


def compute_irr(quotes: DataFrame, actions: DataFrame) -> DataFrame:
    """Compute ``yearly_factor`` (1 + IRR) for holding a share from its first quote to its last.

    Dividends are cash flows on their payment date. Tickers quoted for under a year are excluded.
    """
    quote_struct = F.struct(*QUOTE_ORDER, "current_price")
    endpoints = (
        filter_priced_quotes(quotes)
        .groupBy("ticker")
        .agg(F.array(F.min(quote_struct), F.max(quote_struct)).alias("ends"))
    )
    holdings = (
        adjust_closes_for_splits(endpoints.select("ticker", F.inline("ends")), actions)
        .groupBy("ticker")
        .agg(
            F.min("day").alias("bought_on"),
            F.max("day").alias("sold_on"),
            F.min_by("adjusted_price", "day").alias("cost"),
            F.max_by("adjusted_price", "day").alias("proceeds"),
        )
        .where(F.datediff("sold_on", "bought_on") >= DAYS_PER_YEAR)
    )
    payments_by_day = get_dividend_payments(actions).groupBy(
        F.col("ticker").alias("payer"), "action_date"
    )
    daily_dividends = payments_by_day.agg(
        F.count("*").alias("payments"), F.sum("dividend").alias("paid")
    )
    in_holding_period = F.expr(
        "ticker = payer AND action_date > bought_on AND action_date <= sold_on"
    )

    def build_cash_flow(amount_col: str, date_col: str) -> Column:
        years = (F.datediff(date_col, "bought_on") / DAYS_PER_YEAR).alias("years")
        return F.when(
            F.isnotnull(date_col), F.struct(F.col(amount_col).alias("amount"), years)
        )

    cash_flows = (
        holdings.join(daily_dividends, in_holding_period, "left")
        .groupBy("ticker", "bought_on", "sold_on")
        .agg(
            F.max("cost").alias("cost"),
            F.max(build_cash_flow("proceeds", "sold_on")).alias("sale"),
            F.collect_list(build_cash_flow("paid", "action_date")).alias("dividends"),
            F.coalesce(F.sum("payments"), F.lit(0)).alias("payment_count"),
        )
    )
    inflows = F.array_append("dividends", F.col("sale"))
    returns = with_yearly_factor(cash_flows, "yearly_factor", inflows, F.col("cost"))
    return returns.select(
        "ticker", "bought_on", "sold_on", "payment_count", "yearly_factor"
    )
