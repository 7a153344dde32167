"""Common quote table transformations shared by the analytics modules."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuescreen.operators.picking import get_latest_per_key
from valuescreen.schemas import QUOTE_ORDER


def deduplicate_quotes(quotes: DataFrame, *columns: str) -> DataFrame:
    """Drop duplicate quotes. Redeliveries are exact copies, so only needed columns are shuffled."""
    return quotes.select("quote_id", "ticker", "fetched_at", *columns).distinct()


def get_latest_quotes(quotes: DataFrame, *columns: str) -> DataFrame:
    """Return the latest quote for each ticker, with the given columns."""
    projected_quotes = quotes.select("ticker", "quote_id", "fetched_at", *columns)
    return get_latest_per_key(projected_quotes, ["ticker"], QUOTE_ORDER)


def filter_priced_quotes(quotes: DataFrame) -> DataFrame:
    """Keep quotes with a positive price."""
    return quotes.where("current_price > 0")


def with_pe(quotes: DataFrame) -> DataFrame:
    """Keep quotes with a positive price and positive EPS, and add the unrounded ``pe`` ratio."""
    profitable_quotes = filter_priced_quotes(quotes).where("trailing_eps > 0")
    return profitable_quotes.withColumn(
        "pe", F.try_divide("current_price", "trailing_eps")
    )
