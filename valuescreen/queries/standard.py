"""Shared date constants, inputs and helpers for the built-in queries."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from valuescreen.config import ScreenConfig
from valuescreen.functions.times import truncate_to_day, quarter_starts
from valuescreen.plans.delivery import Destination
from valuescreen.plans.store import SourceStore
from valuescreen.screen.assessment import screen_results
from valuescreen.sinks.sql_table import SqlTable
from valuescreen.sources.requests import get_distinct_tickers
from valuescreen.sources.tables import Sources, read_table
from valuescreen.workspace import create_scratch_path

YEAR = 2023
BASE_COUNTRY = "United Marches"
DATA_END = datetime(2024, 4, 1)
CUTOFFS = quarter_starts(date(2021, 4, 1), DATA_END.date())

JDBC_URL_SETTING = "spark.valuescreen.jdbc.url"


def build_daily_configs(years: Sequence[int]) -> list[ScreenConfig]:
    """Build one config per year, with run dates on consecutive days from 1 May 2024."""
    return [
        ScreenConfig(year, datetime(2024, 5, day))
        for day, year in enumerate(years, start=1)
    ]


def read_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Sources]:
    """Read the request log and the five source tables."""
    return read_table(spark, data_dir, "screen_requests"), Sources.read(spark, data_dir)


def create_temp_store(spark: SparkSession, data_dir: str) -> SourceStore:
    """Copy the five source tables into a temporary store scoped to the Spark application."""
    return SourceStore.create(
        create_scratch_path(spark, "store"), Sources.read(spark, data_dir)
    )


def split_landed_batches(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Return four payload batches: the week from ``DATA_END``, later, earlier, a full replay."""
    payloads = read_table(spark, data_dir, "landed_payloads")
    fetch_date = truncate_to_day("fetched_at")
    start = DATA_END.date()
    end = DATA_END.date() + timedelta(days=6)
    return [
        *map(
            payloads.where,
            (fetch_date.between(start, end), fetch_date > end, fetch_date < start),
        ),
        payloads,
    ]


def build_market_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the results for all requested tickers lazily, without writing them."""
    requests, sources = read_inputs(spark, data_dir)
    return screen_results(sources, ScreenConfig(YEAR), get_distinct_tickers(requests))


def create_temp_destination(spark: SparkSession, **options) -> Destination:
    """Create an empty temporary destination scoped to the Spark application."""
    return Destination(create_scratch_path(spark, "output"), **options)


def create_temp_sql_table(spark: SparkSession) -> SqlTable:
    """Return a handle to a not-yet-created table in the ``spark.valuescreen.jdbc.url`` database.

    Local sessions may leave the setting unset to use an embedded, in-process database.
    """
    url = spark.conf.get(JDBC_URL_SETTING, None)
    name = f"ScreenResults_{uuid4().hex[:12]}"
    return SqlTable(url, name) if url else SqlTable.embedded(spark, name)
