"""Data feed freshness and volume metrics, used to schedule fetches."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuescreen.functions.text import concat_true_names
from valuescreen.functions.times import truncate_to_month, timestamp_ntz_literal
from valuescreen.operators.combining import union_all
from valuescreen.operators.picking import get_max_per_key
from valuescreen.sources.requests import explode_tickers
from valuescreen.sources.tables import Sources

MAX_AGE_DAYS = {
    "quote": 120,
    "snapshot": 120,
    "income": 400,
    "balance": 400,
    "earnings": 400,
}


def compute_feed_freshness(
    requests: DataFrame, sources: Sources, now: datetime
) -> DataFrame:
    """Return each known ticker's last fetch time per source and the sources ``due`` a refresh."""
    events = union_all(
        [
            explode_tickers(requests).withColumn("requested", F.lit(True)),
            sources.quotes.selectExpr("ticker", "fetched_at AS quote_at"),
            sources.snapshots.selectExpr("ticker", "fetched_at AS snapshot_at"),
            sources.statements.selectExpr(
                "ticker",
                "if(statement_kind = 'income', fetched_at, NULL) AS income_at",
                "if(statement_kind = 'balance', fetched_at, NULL) AS balance_at",
            ),
            sources.earnings.selectExpr("ticker", "fetched_at AS earnings_at"),
            sources.actions.selectExpr("ticker", "action_date AS last_action_date"),
        ]
    )
    last_seen = get_max_per_key(
        events, ["ticker"], {name: F.col(name) for name in events.columns[1:]}
    )
    is_due = {
        source: F.isnull(f"{source}_at")
        | (
            F.col(f"{source}_at")
            < timestamp_ntz_literal(now - timedelta(days=max_age_days))
        )
        for source, max_age_days in MAX_AGE_DAYS.items()
    }
    return last_seen.fillna({"requested": False}).withColumn(
        "due", concat_true_names(is_due)
    )


def find_most_polled_tickers(quotes: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return tickers with at least ``min_share`` of a month's quote rows, including duplicates.

    Counts are exact: map-side aggregation is already most effective for the hottest keys.
    """
    ticker_counts = quotes.groupBy(
        truncate_to_month("fetched_at").alias("month_start"), "ticker"
    ).agg(F.count("*").alias("estimated_rows"))
    # One row per calendar month, so small enough to broadcast.
    monthly_totals = ticker_counts.groupBy("month_start").agg(
        F.sum("estimated_rows").alias("month_rows")
    )
    share = F.col("estimated_rows") / F.col("month_rows")
    return ticker_counts.join(F.broadcast(monthly_totals), "month_start").where(
        share >= min_share
    )
