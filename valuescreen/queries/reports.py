"""Reports on the current screen of all requested tickers and on its input data."""

from pyspark.sql import DataFrame, SparkSession

from valuescreen.analytics import companions, feeds, listings, reports
from valuescreen.config import ScreenConfig
from valuescreen.plans.market import materialize_requested_facts
from valuescreen.queries.standard import (
    DATA_END,
    YEAR,
    build_market_results,
    read_inputs,
)
from valuescreen.screen.assessment import score_facts
from valuescreen.sources.tables import read_table


def buy_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all eligible companies that trade at or below their maximum entry price."""
    return reports.rank_bargains(build_market_results(spark, data_dir))


def issuer_buy_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the buy list to each issuer's best listing, so no company is bought twice."""
    issuers = listings.resolve_issuers(read_table(spark, data_dir, "stock_quotes"))
    return reports.rank_bargains(build_market_results(spark, data_dir), issuers)


def watch_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return companies that would make the buy list at a lower price, with that target price."""
    facts = materialize_requested_facts(*read_inputs(spark, data_dir))
    return reports.compute_price_targets(score_facts(facts, ScreenConfig(YEAR)))


def sector_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten companies by score for each country and sector."""
    return reports.get_top_scorers(build_market_results(spark, data_dir))


def pass_rates_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each rule's passes, failures and unknowns by market, sector and industry."""
    return reports.compute_pass_rates(build_market_results(spark, data_dir))


def screen_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the companies remaining after each successive rule, and those failing only it."""
    return reports.build_rule_funnel(build_market_results(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure score sensitivity to 36 combinations of P/E, growth and liquidity thresholds."""
    return reports.sweep_thresholds(
        build_market_results(spark, data_dir),
        pe_limits=(10, 15, 20, 25),
        growth_limits=(33.3, 66.3, 100),
        ratio_limits=(1.5, 2, 2.5),
    )


def capped_portfolio_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each country's high scorers by market cap, capped at three times equal weight."""
    return reports.compute_capped_weights(build_market_results(spark, data_dir))


def source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each ticker's missing or stale sources as of the end of the stored data."""
    return feeds.compute_feed_freshness(*read_inputs(spark, data_dir), now=DATA_END)


def approx_most_polled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the tickers that account for at least 0.2 percent of a month's quotes."""
    return feeds.find_most_polled_tickers(read_table(spark, data_dir, "stock_quotes"))


def co_requested_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five tickers that most often co-occur with each ticker in requests."""
    return companions.find_top_cooccurrences(
        read_table(spark, data_dir, "screen_requests")
    )
