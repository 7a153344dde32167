"""Queries that fit models on the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from valuescreen.models import (
    book_value,
    calibration,
    dividend_cuts,
    eps_forecast,
    styles,
)
from valuescreen.queries.stages import fundamentals
from valuescreen.queries.standard import YEAR
from valuescreen.sources.tables import read_table, read_tables


def fit_growth_multiple(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each sector's base multiple and growth slope to observed prices."""
    return calibration.fit_sector_multiples(fundamentals(spark, data_dir))


def forecast_eps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the screening year's EPS using only earlier years."""
    return eps_forecast.forecast(read_table(spark, data_dir, "annual_earnings"), YEAR)


def predict_dividend_cut(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each payer's probability of a cut in the screening year, as of the prior year."""
    actions, earnings = read_tables(
        spark, data_dir, "corporate_actions", "annual_earnings"
    )
    predictions = dividend_cuts.predict_dividend_cuts(actions, earnings, YEAR - 1)
    return predictions.withColumnRenamed("rate", f"rate_{YEAR - 1}")


def impute_price_to_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's price-to-book ratio, imputed from its other metrics if missing."""
    return book_value.impute(read_table(spark, data_dir, "stock_quotes"))


def cluster_value_styles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stocks into eight styles by earnings yield, P/B, income and profitability."""
    return styles.cluster_styles(read_table(spark, data_dir, "stock_quotes"))


def approx_nearest_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each company's five approximate nearest neighbors by valuation profile."""
    return styles.find_nearest_peers(read_table(spark, data_dir, "stock_quotes"))
