"""End-to-end screening runs and queries over the result history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuescreen.config import ScreenConfig
from valuescreen.plans.currency import run_screen_in_base_currency
from valuescreen.plans.market import load_and_screen, run_screen, run_screens
from valuescreen.plans.payloads import run_screen_from_payloads
from valuescreen.plans.refresh import refresh_results
from valuescreen.plans.requests import serve_requests
from valuescreen.plans.series import YearlySeries
from valuescreen.queries.standard import (
    BASE_COUNTRY,
    YEAR,
    build_daily_configs,
    split_landed_batches,
    build_market_results,
    create_temp_destination,
    create_temp_sql_table,
    create_temp_store,
    read_inputs,
)
from valuescreen.schemas import VALUATION_COLUMNS
from valuescreen.screen.assessment import rescore
from valuescreen.sinks.batch_table import KeyedTable
from valuescreen.sinks.history import preview_history, read_history, write_history
from valuescreen.sources.tables import read_table, read_tables

# At least one column from each source, plus the scoring results.
_SUMMARY_COLUMNS = (
    "company",
    "price",
    "pe",
    "lt_debt_equity",
    "revenue_m",
    "net_current_assets_m",
    "dividends_since",
    "eps_0",
    "intrinsic_value",
    "max_entry_price",
    "preconditions",
    "test_points",
)


def screen_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen all requested tickers from the source tables and append to the history table."""
    destination = create_temp_destination(spark)
    run_screen(*read_inputs(spark, data_dir), ScreenConfig(YEAR), destination)
    return read_history(spark, destination.history)


def screen_from_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen all landed tickers using only raw payloads and append to the history table."""
    destination = create_temp_destination(spark)
    payloads = read_table(spark, data_dir, "landed_payloads")
    run_screen_from_payloads(payloads, ScreenConfig(YEAR), destination)
    return read_history(spark, destination.history)


def screen_each_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process each logged request using its own tickers and screening year."""
    requests, sources = read_inputs(spark, data_dir)
    results = serve_requests(
        requests, sources, ScreenConfig(YEAR), create_temp_destination(spark)
    )
    return results.select(
        "request_id",
        "ticker",
        "screen_year",
        "status",
        "price",
        "eps_0",
        "growth_pct",
        "intrinsic_value",
        "margin_of_safety",
        "max_entry_price",
        "preconditions",
        "test3",
        "test4",
        "test_points",
    )


def screen_strict_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history after a strict run for ``YEAR`` overwrites one for the previous year."""
    destination = create_temp_destination(spark, overwrite=True)
    configs = [ScreenConfig(year, strict=True) for year in (YEAR - 1, YEAR)]
    run_screens(*read_inputs(spark, data_dir), configs, destination)
    return read_history(spark, destination.history)


def screen_load_sql_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write two runs to the history table and a new SQL table, then read the SQL table back."""
    table = create_temp_sql_table(spark)
    destination = create_temp_destination(spark, sql_table=table)
    run_screens(
        *read_inputs(spark, data_dir), build_daily_configs([YEAR, YEAR]), destination
    )
    return table.read(spark).select(
        "ticker",
        "last_update",
        "company",
        "sector",
        "country",
        "price",
        "pe",
        "revenue_m",
        "dividends_since",
        "intrinsic_value",
        "max_entry_price",
        "preconditions",
        "test2_2",
        "test_points",
    )


def screen_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history and current scores of three yearly runs after an interruption and resume.

    Simulates the worst case: a run is written to the history but not yet to the current table.
    """
    folder = create_temp_destination(spark).folder
    requests, sources = read_inputs(spark, data_dir)
    configs = [ScreenConfig(year) for year in range(YEAR - 2, YEAR + 1)]
    for completed_write in YearlySeries(spark, folder).writes(
        requests, sources, configs
    ):
        if completed_write == ("history", YEAR - 1):
            break

    resumed = YearlySeries(spark, folder)
    resumed.run(requests, sources, configs)
    history = resumed.history.read().select(
        "ticker",
        "screen_year",
        "eps_0",
        "intrinsic_value",
        "margin_of_safety",
        "test_points",
    )
    current = resumed.current.read().selectExpr(
        "ticker", "screen_year AS current_year", "test_points AS current_points"
    )
    return history.join(current, "ticker", "left")


def screen_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the current results, then refresh the tickers affected by newly landed payloads."""
    destination = create_temp_destination(spark)
    store = create_temp_store(spark, data_dir)
    current = KeyedTable(spark, destination.path("current"), ["ticker"])
    current.replace(0, build_market_results(spark, data_dir))
    requests, payloads = read_tables(
        spark, data_dir, "screen_requests", "landed_payloads"
    )
    refreshed = refresh_results(
        current, requests, store, payloads, ScreenConfig(YEAR), destination
    )
    return refreshed.select("ticker", "outcome", *_SUMMARY_COLUMNS)


def screen_day_after_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of four daily runs, each first loading a batch into the same store."""
    destination = create_temp_destination(spark)
    store = create_temp_store(spark, data_dir)
    requests = read_table(spark, data_dir, "screen_requests")
    batches = split_landed_batches(spark, data_dir)
    for batch, config in zip(batches, build_daily_configs([YEAR] * len(batches))):
        load_and_screen(store, batch, requests, config, destination)
    history = read_history(spark, destination.history)
    return history.select("ticker", "last_update", *_SUMMARY_COLUMNS)


def screen_export_labeled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append two runs to a history table with display labels as column names, and read it back."""
    destination = create_temp_destination(spark, labeled=True)
    run_screens(
        *read_inputs(spark, data_dir),
        build_daily_configs([YEAR - 1, YEAR]),
        destination,
    )
    labels = "|".join(spark.read.parquet(destination.history).columns)
    return read_history(spark, destination.history).withColumn(
        "stored_labels", F.lit(labels)
    )


def screen_in_one_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the screen with market cap, revenue and pretax income converted to the base currency."""
    rates = read_table(spark, data_dir, "exchange_rates")
    destination = create_temp_destination(spark)
    converted = run_screen_in_base_currency(
        *read_inputs(spark, data_dir),
        rates,
        BASE_COUNTRY,
        ScreenConfig(YEAR),
        destination,
    )
    return converted.select(
        "ticker",
        "country",
        "quote_rate",
        "income_rate",
        "market_cap_bn",
        "revenue_m",
        "pretax_income_m",
        "preconditions",
        "test0",
        "test1",
        "test_points",
        "local_points",
    )


def history_append_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append three yearly runs and a rerun of the last year, then read the full history."""
    destination = create_temp_destination(spark)
    configs = build_daily_configs([YEAR - 2, YEAR - 1, YEAR, YEAR])
    run_screens(*read_inputs(spark, data_dir), configs, destination)
    return read_history(spark, destination.history)


def history_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 rows of a two-run history, read using a glob pattern."""
    destination = create_temp_destination(spark)
    run_screens(
        *read_inputs(spark, data_dir),
        build_daily_configs([YEAR - 1, YEAR]),
        destination,
    )
    return preview_history(spark, f"{destination.history}/*.parquet")


def rescore_five_year_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a run, then rescore it with five-year EPS means using only the stored columns."""
    history_path = create_temp_destination(spark).history
    write_history(build_market_results(spark, data_dir), history_path)
    return rescore(read_history(spark, history_path), mean_years=5).select(
        "ticker", *VALUATION_COLUMNS, "test5", "test8", "test_points", "stored_points"
    )
