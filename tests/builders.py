"""Builders for test rows and DataFrames. All companies and figures are synthetic."""

import json
from datetime import date, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from valuescreen.schemas import TABLE_SCHEMAS
from valuescreen.sources.payloads import FEED_SCHEMAS
from valuescreen.sources.tables import SOURCE_TABLES, Sources

FETCHED_AT = datetime(2024, 3, 1)
PASSING_EPS = dict(
    zip(range(2023, 2013, -1), [5.0, 4.5, 4.0, 3.5, 3.2, 3.0, 2.8, 2.5, 2.0, 1.5])
)
PASSING_DIVIDENDS = {1995: 0.1, 2023: 0.5}
PASSING_LINE_ITEMS = {
    "Total Revenue": 8e9,
    "Pretax Income": 9e8,
    "Total Assets": 2e10,
    "Current Assets": 5e9,
    "Current Liabilities": 2e9,
    "Long Term Debt": 1e9,
}


def table(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from row dictionaries, using the named input table's schema."""
    schema = TABLE_SCHEMAS[table_name]
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def index_by_ticker(df: DataFrame) -> dict:
    """Collect the rows into a dictionary keyed by ticker, asserting that tickers are unique."""
    rows = df.collect()
    rows_by_ticker = {row.ticker: row for row in rows}
    assert len(rows_by_ticker) == len(rows)
    return rows_by_ticker


def quote(
    ticker: str, quote_id: int = 1, fetched_at: datetime = FETCHED_AT, **overrides
) -> dict:
    return {
        "quote_id": quote_id,
        "ticker": ticker,
        "fetched_at": fetched_at,
        "short_name": f"{ticker} Co",
        "sector_disp": "Industrials",
        "industry_disp": "Tools",
        "country": "Erewhon",
        "market_cap": 50_000_000_000,
        "price_to_book": 1.5,
        "dividend_yield": 0.025,
        "payout_ratio": 0.4,
        "trailing_eps": 5.0,
        "return_on_equity": 0.18,
        "current_ratio": 2.5,
        "debt_to_equity": 45.0,
        "current_price": 60.0,
    } | overrides


def snapshot(
    ticker: str, snapshot_id: int = 1, fetched_at: datetime = FETCHED_AT, **overrides
) -> dict:
    key_fields = {
        "snapshot_id": snapshot_id,
        "ticker": ticker,
        "fetched_at": fetched_at,
    }
    return key_fields | {"eps_past_5y": "35.00%", "lt_debt_eq": "0.30"} | overrides


def cell(ticker: str, line_item: str, amount: float | None, **overrides) -> dict:
    return {
        "ticker": ticker,
        "statement_kind": (
            "income" if line_item.endswith(("Revenue", "Income")) else "balance"
        ),
        "line_item": line_item,
        "period_end": date(2023, 12, 31),
        "amount": amount,
        "fetched_at": FETCHED_AT,
    } | overrides


def action(
    ticker: str, action_date: date, dividend: float | None, split_ratio: float = 0.0
) -> dict:
    return {
        "ticker": ticker,
        "action_date": action_date,
        "dividend": dividend,
        "split_ratio": split_ratio,
    }


def report(
    ticker: str, fiscal_date_ending: str, eps, fetched_at: datetime = FETCHED_AT
) -> dict:
    values = (ticker, fiscal_date_ending, str(eps), fetched_at)
    return dict(zip(TABLE_SCHEMAS["annual_earnings"].names, values))


def response(
    payload_id: int, ticker: str, feed: str, payload, fetched_at=FETCHED_AT
) -> dict:
    text = json.dumps(payload) if isinstance(payload, dict) else payload
    return dict(
        zip(
            TABLE_SCHEMAS["landed_payloads"].names,
            (payload_id, ticker, feed, fetched_at, text),
        )
    )


def build_payload(feed: str, row: dict) -> dict:
    """Convert a quote or snapshot row to the provider's JSON payload format."""
    return {field.key: row[field.column] for field in FEED_SCHEMAS[feed]}


def build_company_rows(
    ticker: str,
    lines=PASSING_LINE_ITEMS,
    dividends=PASSING_DIVIDENDS,
    eps=PASSING_EPS,
    shown=None,
    **quote_overrides,
) -> dict[str, list[dict]]:
    """Build the source rows for one company. The defaults pass every screening rule."""
    return {
        "stock_quotes": [quote(ticker, **quote_overrides)],
        "screener_snapshots": [snapshot(ticker, **(shown or {}))],
        "statement_cells": [
            cell(ticker, line_item, amount) for line_item, amount in lines.items()
        ],
        "corporate_actions": [
            action(ticker, date(year, 3, 15), dividend)
            for year, dividend in dividends.items()
        ],
        "annual_earnings": [
            report(ticker, f"{year}-12-31", value) for year, value in eps.items()
        ],
    }


def sources(spark: SparkSession, *companies: dict[str, list[dict]]) -> Sources:
    """Combine the rows of the given companies into the five source DataFrames."""
    return Sources._make(
        table(
            spark, name, [row for company in companies for row in company.get(name, [])]
        )
        for name in SOURCE_TABLES
    )


def omit_keys(mapping: dict, *keys) -> dict:
    return {key: value for key, value in mapping.items() if key not in keys}
