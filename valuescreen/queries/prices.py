"""Queries over the full quote history."""

from pyspark.sql import DataFrame, SparkSession

from valuescreen.analytics import dividends, earnings, markets, prices, relative_value
from valuescreen.sources.tables import read_table, read_tables


def split_adjusted_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust every historical price and trailing EPS for stock splits."""
    return prices.compute_adjusted_prices(*_read_quotes_and_actions(spark, data_dir))


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outlier quotes that differ from the quarter's typical price by more than 5x."""
    return prices.find_price_outliers(*_read_quotes_and_actions(spark, data_dir))


def trailing_dividend_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each quote's yield from the dividends paid in the trailing year."""
    return dividends.compute_trailing_yields(*_read_quotes_and_actions(spark, data_dir))


def holding_irr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the annualized internal rate of return of each stock, including dividends."""
    return dividends.compute_irr(*_read_quotes_and_actions(spark, data_dir))


def quotes_with_known_eps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each quote with the latest annual EPS known as of its fetch time."""
    return earnings.with_point_in_time_eps(
        *read_tables(spark, data_dir, "stock_quotes", "annual_earnings")
    )


def rolling_pe_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each quote's P/E with the company's own range over the trailing year."""
    return prices.compute_pe_bands(_read_quotes(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's maximum drawdown in market cap and when it recovered."""
    return prices.compute_max_drawdowns(_read_quotes(spark, data_dir))


def sector_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a chain-linked monthly market cap index for each country and sector."""
    return markets.compute_chained_index(_read_quotes(spark, data_dir))


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's beta against the whole market."""
    return markets.compute_betas(_read_quotes(spark, data_dir))


def approx_cheap_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily counts of quoted and of cheap companies over a rolling 90-day window."""
    return markets.compute_market_breadth(_read_quotes(spark, data_dir))


def industry_relative_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each company's P/E with its industry instead of a fixed threshold."""
    return relative_value.compare_to_industry(_read_quotes(spark, data_dir))


def clipped_industry_pe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean P/E per industry and year, iteratively removing all outliers."""
    return relative_value.compute_industry_mean_pe(_read_quotes(spark, data_dir))


def approx_pe_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate P/E quantiles by sector and month."""
    return relative_value.estimate_sector_pe_quantiles(_read_quotes(spark, data_dir))


def implied_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the earnings growth implied by each company's latest price."""
    return relative_value.compute_implied_growth(_read_quotes(spark, data_dir))


def _read_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stock_quotes")


def _read_quotes_and_actions(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "stock_quotes", "corporate_actions")
