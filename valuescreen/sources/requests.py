"""Parse screening requests, each a user-entered comma-separated ticker list and year."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuescreen.functions.text import parse_year, split_tickers
from valuescreen.session import create_local_dataframe


def typed_lists(spark: SparkSession, ticker_lists: Iterable[str]) -> DataFrame:
    """Load comma-separated ticker lists into a ``tickers_list`` column, as in the request log."""
    return create_local_dataframe(
        spark, "tickers_list string", [(text,) for text in ticker_lists]
    )


def explode_tickers(requests_df: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per request and distinct ticker, retaining the columns in ``keep_cols``."""
    return requests_df.select(
        *keep_cols, F.explode(split_tickers(F.col("tickers_list"))).alias("ticker")
    )


def get_distinct_tickers(requests_df: DataFrame) -> DataFrame:
    """Return the distinct tickers across all requests."""
    return explode_tickers(requests_df).distinct()


def count_requests_by_ticker(requests_df: DataFrame) -> DataFrame:
    """Return the request count and latest request time for each ticker."""
    return (
        explode_tickers(requests_df, "requested_at")
        .groupBy("ticker")
        .agg(
            F.count("*").alias("request_count"),
            F.max("requested_at").alias("last_requested_at"),
        )
    )


def with_parsed_year(requests_df: DataFrame) -> DataFrame:
    """Add ``year``, parsed from the trimmed ``screen_year``, or null if it is not four digits."""
    return requests_df.withColumn("year", parse_year(F.trim("screen_year")))
