"""Queries that run each screening stage separately, for all tickers in that stage's sources."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuescreen.analytics.earnings import build_ten_year_history
from valuescreen.config import ScreenConfig
from valuescreen.queries.standard import YEAR, create_temp_destination, read_inputs
from valuescreen.schemas import FEATURE_COLUMNS, VALUATION_COLUMNS
from valuescreen.screen.assessment import (
    build_rejects,
    rescore,
    screen_results,
    fill_nulls_with_nan,
)
from valuescreen.screen.facts import (
    LINE_ITEMS,
    action_facts,
    build_facts,
    get_latest_statement,
    aggregate_facts_per_ticker,
)
from valuescreen.screen.features import with_balance, with_dividend_record, with_income
from valuescreen.screen.rules import RULES
from valuescreen.sources.requests import count_requests_by_ticker, get_distinct_tickers
from valuescreen.sources.tables import Sources, read_table


def ticker_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each requested ticker with its request count and latest request time."""
    return count_requests_by_ticker(read_table(spark, data_dir, "screen_requests"))


def screen_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the requested tickers that fail validation, with all of their reject reasons."""
    requests, sources = read_inputs(spark, data_dir)
    rejects = build_rejects(build_facts(sources, get_distinct_tickers(requests)))
    return create_temp_destination(spark).write("rejects", rejects)


def all_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all 58 result columns for every screenable ticker, whether or not it was requested."""
    return screen_results(Sources.read(spark, data_dir), ScreenConfig(YEAR))


def fundamentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profile, scaled metrics and price ratios from the latest quote and snapshot."""
    columns = FEATURE_COLUMNS[: FEATURE_COLUMNS.index("revenue_m")]
    return all_results(spark, data_dir).select(*columns).drop("last_update")


def latest_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and pretax income from each ticker's latest income statement, in millions."""
    facts = get_latest_statement(
        read_table(spark, data_dir, "statement_cells"), "income"
    )
    period_end = F.col("income_period").alias("period_end")
    return with_income(facts).select("ticker", period_end, *LINE_ITEMS["income"])


def latest_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's latest assets, liabilities, debt and working capital, in millions."""
    facts = get_latest_statement(
        read_table(spark, data_dir, "statement_cells"), "balance"
    )
    period_end = F.col("balance_period").alias("period_end")
    columns = [*LINE_ITEMS["balance"], "net_current_assets_m"]
    return with_balance(facts).select("ticker", period_end, *columns)


def dividend_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's first corporate action year and dividend record start year."""
    facts = aggregate_facts_per_ticker(
        read_table(spark, data_dir, "corporate_actions"), action_facts()
    )
    columns = ["ticker", "first_action_year", "last_zero_year", "dividends_since"]
    return with_dividend_record(facts).select(*columns)


def eps_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each ticker's annual EPS into ten columns, counting back from the screening year."""
    return build_ten_year_history(read_table(spark, data_dir, "annual_earnings"), YEAR)


def valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's earnings growth, intrinsic value, margin of safety and entry price."""
    return all_results(spark, data_dir).select("ticker", *VALUATION_COLUMNS)


def score_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's eligibility, ten test results and total points."""
    return all_results(spark, data_dir).select("ticker", *RULES, "test_points")


def score_gaps_as_nan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore with nulls treated as NaN and report the score difference as ``gap_points``."""
    rescored = rescore(fill_nulls_with_nan(all_results(spark, data_dir)))
    gap_points = (F.col("test_points") - F.col("stored_points")).alias("gap_points")
    return rescored.select(
        "ticker", "max_entry_price", *RULES, "test_points", gap_points
    )
