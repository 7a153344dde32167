"""Queries that replay stored tables through the streaming jobs in micro-batches, with restarts."""

from pyspark.sql import DataFrame, SparkSession

from valuescreen.config import ScreenConfig
from valuescreen.queries.stages import valuation
from valuescreen.queries.standard import YEAR
from valuescreen.sources.tables import read_table, read_tables
from valuescreen.streaming.payloads import (
    FeedHealthJob,
    FetchSessionsJob,
    LiveScreenJob,
)
from valuescreen.streaming.quotes import (
    DailyBarsJob,
    LatestQuotesJob,
    QuoteSnapshotJoinJob,
    QuoteArchiveJob,
)
from valuescreen.streaming.replay import replay_tables
from valuescreen.streaming.signals import EntryAlertsJob, PeCrossingsJob
from valuescreen.workspace import create_scratch_path


def stream_live_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the screening results as raw payloads arrive."""
    job = LiveScreenJob(spark, create_scratch_path(spark, "stream"), ScreenConfig(YEAR))
    return replay_tables(job, read_table(spark, data_dir, "landed_payloads")).select(
        "ticker",
        "company",
        "price",
        "pe",
        "eps_growth_5y_pct",
        "revenue_m",
        "net_current_assets_m",
        "dividends_since",
        "eps_0",
        "intrinsic_value",
        "margin_of_safety",
        "max_entry_price",
        "preconditions",
        "test_points",
    )


def stream_quote_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and archive an at-least-once quote feed, storing each quote exactly once."""
    job = QuoteArchiveJob(spark, create_scratch_path(spark, "stream"))
    archived = replay_tables(job, read_table(spark, data_dir, "stock_quotes"))
    return archived.select(
        "quote_id", "ticker", "fetched_at", "current_price", "stored_in"
    )


def stream_latest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest quote for each ticker."""
    job = LatestQuotesJob(spark, create_scratch_path(spark, "stream"))
    return replay_tables(job, read_table(spark, data_dir, "stock_quotes"))


def stream_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the quote feed into daily open, high, low and close (OHLC) bars."""
    job = DailyBarsJob(spark, create_scratch_path(spark, "stream"))
    return replay_tables(job, read_table(spark, data_dir, "stock_quotes"))


def stream_entry_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per company and day on which a quote reaches the screen's entry price."""
    job = EntryAlertsJob(spark, create_scratch_path(spark, "stream"))
    job.fix_entry_prices(valuation(spark, data_dir))
    return replay_tables(job, read_table(spark, data_dir, "stock_quotes"))


def stream_pe_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an event each time a company starts or stops passing the P/E test."""
    job = PeCrossingsJob(spark, create_scratch_path(spark, "stream"))
    return replay_tables(job, read_table(spark, data_dir, "stock_quotes"))


def stream_provider_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each quote to the snapshots fetched up to five minutes after it."""
    job = QuoteSnapshotJoinJob(spark, create_scratch_path(spark, "stream"))
    return replay_tables(
        job, *read_tables(spark, data_dir, "stock_quotes", "screener_snapshots")
    )


def stream_fetch_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each ticker's payloads and flag the sessions that contain all six feeds."""
    job = FetchSessionsJob(spark, create_scratch_path(spark, "stream"))
    return replay_tables(job, read_table(spark, data_dir, "landed_payloads"))


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor each feed's invalid payload rate over six-hour sliding windows."""
    job = FeedHealthJob(spark, create_scratch_path(spark, "stream"))
    return replay_tables(job, read_table(spark, data_dir, "landed_payloads"))
