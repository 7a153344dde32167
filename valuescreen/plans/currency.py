"""Run the screen with size thresholds applied to amounts converted to a base currency."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from valuescreen.config import ScreenConfig
from valuescreen.functions.numbers import round_exact
from valuescreen.functions.times import truncate_to_day
from valuescreen.operators.combining import salted_join, union_all
from valuescreen.plans.delivery import Destination, enforce_reject_policy
from valuescreen.plans.market import materialize_requested_facts
from valuescreen.schemas import RESULT_SCHEMA
from valuescreen.screen.assessment import build_rejects, score_facts, with_run_timestamp
from valuescreen.screen.rules import with_score
from valuescreen.sources.tables import Sources
from valuescreen.workspace import materialize


def run_screen_in_base_currency(
    requests_df: DataFrame,
    sources: Sources,
    rates_df: DataFrame,
    base_country: str,
    config: ScreenConfig,
    destination: Destination,
) -> DataFrame:
    """Screen with market cap, revenue and pretax income in the currency of ``base_country``.

    Market cap is converted at ``quote_rate``, the exchange rate as of the quote date, and the other
    two at ``income_rate``, the rate as of their period end. They are null if no rate is available.
    No other columns are converted. Results are appended to ``converted_history`` with both rates
    and ``local_points``, the score before conversion. Returns that full table after the write.
    """
    if config.gaps_as_nan:
        raise ValueError("a converted run does not score gaps as NaN")
    facts_df = materialize_requested_facts(requests_df, sources).withColumns(
        {
            "quote_day": truncate_to_day("quote.fetched_at"),
            "income_day": F.col("income_period"),
        }
    )
    rejects_df = build_rejects(facts_df, config.strict)
    enforce_reject_policy(rejects_df, config)
    days_df = facts_df.select(
        "quote.country", F.explode(F.array("quote_day", "income_day")).alias("day")
    )
    daily_rates_df = materialize(
        get_rates_as_of(days_df, rates_df, base_country), "rates"
    )

    scored_df = score_facts(facts_df, config).withColumnRenamed(
        "test_points", "local_points"
    )
    for prefix in ("quote", "income"):
        lookup_df = daily_rates_df.toDF("country", f"{prefix}_day", f"{prefix}_rate")
        scored_df = salted_join(
            scored_df, lookup_df, ["country", f"{prefix}_day"], ["ticker"], "left"
        )
    converted_cols = {
        "market_cap_bn": round_exact(
            F.expr("zeroifnull(quote.market_cap) / quote_rate / 1e9")
        ),
        "revenue_m": F.expr("revenue_m / income_rate"),
        "pretax_income_m": F.expr("pretax_income_m / income_rate"),
    }
    results_df = with_score(
        scored_df.withColumns(converted_cols), config.year, config.limits
    ).select(*RESULT_SCHEMA.names, "quote_rate", "income_rate", "local_points")
    outputs = {
        "converted_history": results_df,
        "rejects": with_run_timestamp(rejects_df, config),
    }
    return destination.write_all(outputs)["converted_history"]


def get_rates_as_of(
    days_df: DataFrame, rates_df: DataFrame, base_country: str
) -> DataFrame:
    """Return the latest positive ``rate`` as of each distinct ``country`` and ``day``.

    If a day has several rates, the most recently fetched is used. Both inputs are first reduced to
    one row per country and day, so the number of calendar days bounds each window partition's size.
    """
    last_fetched_rate = F.max_by("units_per_base", F.struct("fetched_at", "rate_id"))
    daily_rates_df = (
        rates_df.where("units_per_base > 0")
        .groupBy("country", F.col("rate_date").alias("day"))
        .agg(last_fetched_rate.alias("rate"))
    )
    requested_days_df = days_df.dropna().distinct().withColumn("is_wanted", F.lit(True))
    forward_filled_rate = F.last("rate", ignorenulls=True).over(
        Window.partitionBy("country").orderBy("day")
    )
    rate = F.when(F.col("country") == base_country, 1.0).otherwise(forward_filled_rate)
    timeline_df = union_all([daily_rates_df, requested_days_df]).withColumn(
        "rate", rate
    )
    return timeline_df.where("is_wanted").select("country", "day", "rate")
