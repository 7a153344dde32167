"""Schema definitions for the input tables and the screening results."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from valuescreen.config import EPS_YEARS

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP_NTZ = TimestampNTZType()


def _table(never_null: tuple[str, ...], **columns: DataType) -> StructType:
    return StructType(
        [
            StructField(name, dtype, name not in never_null)
            for name, dtype in columns.items()
        ]
    )


TABLE_SCHEMAS = {
    "screen_requests": _table(
        never_null=("request_id", "requested_at", "tickers_list", "screen_year"),
        request_id=LONG,
        requested_at=TIMESTAMP_NTZ,
        tickers_list=STRING,
        screen_year=STRING,
    ),
    "stock_quotes": _table(
        never_null=("quote_id", "ticker", "fetched_at"),
        quote_id=LONG,
        ticker=STRING,
        fetched_at=TIMESTAMP_NTZ,
        short_name=STRING,
        sector_disp=STRING,
        industry_disp=STRING,
        country=STRING,
        market_cap=LONG,
        price_to_book=DOUBLE,
        dividend_yield=DOUBLE,
        payout_ratio=DOUBLE,
        trailing_eps=DOUBLE,
        return_on_equity=DOUBLE,
        current_ratio=DOUBLE,
        debt_to_equity=DOUBLE,
        current_price=DOUBLE,
    ),
    "screener_snapshots": _table(
        never_null=("snapshot_id", "ticker", "fetched_at"),
        snapshot_id=LONG,
        ticker=STRING,
        fetched_at=TIMESTAMP_NTZ,
        eps_past_5y=STRING,
        lt_debt_eq=STRING,
    ),
    "statement_cells": _table(
        never_null=(
            "ticker",
            "statement_kind",
            "line_item",
            "period_end",
            "fetched_at",
        ),
        ticker=STRING,
        statement_kind=STRING,
        line_item=STRING,
        period_end=DATE,
        amount=DOUBLE,
        fetched_at=TIMESTAMP_NTZ,
    ),
    "corporate_actions": _table(
        never_null=("ticker", "action_date"),
        ticker=STRING,
        action_date=DATE,
        dividend=DOUBLE,
        split_ratio=DOUBLE,
    ),
    "annual_earnings": _table(
        never_null=("ticker", "fetched_at"),
        ticker=STRING,
        fiscal_date_ending=STRING,
        reported_eps=STRING,
        fetched_at=TIMESTAMP_NTZ,
    ),
    "landed_payloads": _table(
        never_null=("payload_id", "ticker", "feed", "fetched_at"),
        payload_id=LONG,
        ticker=STRING,
        feed=STRING,
        fetched_at=TIMESTAMP_NTZ,
        payload=STRING,
    ),
    "exchange_rates": _table(
        never_null=("rate_id", "country", "rate_date", "fetched_at"),
        rate_id=LONG,
        country=STRING,
        rate_date=DATE,
        units_per_base=DOUBLE,
        fetched_at=TIMESTAMP_NTZ,
    ),
}

QUOTE_ORDER = ("fetched_at", "quote_id")
QUOTE_FIELDS = tuple(
    name
    for name in TABLE_SCHEMAS["stock_quotes"].names
    if name not in ("ticker", *QUOTE_ORDER)
)
PROFILE_FIELDS = ("short_name", "sector_disp", "industry_disp", "country")
SNAPSHOT_ORDER = ("fetched_at", "snapshot_id")
SNAPSHOT_FIELDS = ("eps_past_5y", "lt_debt_eq")
PAYLOAD_ORDER = ("fetched_at", "payload_id")
CELL_KEY = ("ticker", "statement_kind", "line_item", "period_end")
ACTION_KEY = tuple(TABLE_SCHEMAS["corporate_actions"].names)

EPS_COLUMNS = tuple(f"eps_{years_back}" for years_back in range(EPS_YEARS))

# Result columns in output order, as (name, type, display label). Dashboards depend on the labels.
_RESULT_COLUMNS = (
    ("ticker", STRING, "Ticker"),
    ("company", STRING, "Company"),
    ("sector", STRING, "Sector"),
    ("industry", STRING, "Industry"),
    ("country", STRING, "Country"),
    ("market_cap_bn", DOUBLE, "MarketCap(BN)"),
    ("pb", DOUBLE, "P/B"),
    ("dividend_yield_pct", DOUBLE, "Dividend Yield(%)"),
    ("payout_ratio_pct", DOUBLE, "Payout Ratio (%)"),
    ("eps_ttm", DOUBLE, "EPS(ttm)"),
    ("eps_growth_5y_pct", DOUBLE, "EPS growth past 5 years(%)"),
    ("roe_pct", DOUBLE, "ROE(%)"),
    ("current_ratio", DOUBLE, "Current Ratio"),
    ("lt_debt_equity", DOUBLE, "LT Debt/Equity"),
    ("total_debt_equity", DOUBLE, "Total Debt/Equity"),
    ("price", DOUBLE, "Price"),
    ("last_update", TIMESTAMP_NTZ, "LastUpdate"),
    ("pe", DOUBLE, "P/E"),
    ("ep_pct", DOUBLE, "E/P (%)"),
    ("price_to_assets", DOUBLE, "PriceToAssets"),
    ("revenue_m", DOUBLE, "Total Revenue(M)"),
    ("pretax_income_m", DOUBLE, "Pretax Income(M)"),
    ("total_assets_m", DOUBLE, "Total Assets(M)"),
    ("current_assets_m", DOUBLE, "Current Assets(M)"),
    ("current_liabilities_m", DOUBLE, "Current Liabilities(M)"),
    ("long_term_debt_m", DOUBLE, "Long Term Debt(M)"),
    ("net_current_assets_m", DOUBLE, "Net Current Assets(M)"),
    ("first_action_year", INT, "First Dividend Record"),
    ("dividends_since", INT, "Continue Dividends Payment Since"),
    ("eps_0", DOUBLE, "EPS LastYear"),
    *(
        (f"eps_{years_back}", DOUBLE, f"EPS LastYear-{years_back}")
        for years_back in range(1, EPS_YEARS)
    ),
    ("eps_avg_recent", DOUBLE, "Recently Years EPS Avg"),
    ("eps_avg_older", DOUBLE, "Older Years EPS Avg"),
    ("growth", DOUBLE, "Growth"),
    ("growth_pct", DOUBLE, "Growth(%)"),
    ("intrinsic_value", DOUBLE, "Value"),
    ("margin_of_safety", DOUBLE, "Margin of Safety"),
    ("max_entry_price", DOUBLE, "Max Entry Price"),
    ("preconditions", BOOLEAN, "Preconditions"),
    ("test0", BOOLEAN, "Test0"),
    ("test1", BOOLEAN, "Test1"),
    ("test2_1", BOOLEAN, "Test2-1"),
    ("test2_2", BOOLEAN, "Test2-2"),
    ("test3", BOOLEAN, "Test3"),
    ("test4", BOOLEAN, "Test4"),
    ("test5", BOOLEAN, "Test5"),
    ("test6", BOOLEAN, "Test6"),
    ("test7", BOOLEAN, "Test7"),
    ("test8", BOOLEAN, "Test8"),
    ("test_points", INT, "TestPoints"),
)

RESULT_SCHEMA = StructType(
    [StructField(name, dtype) for name, dtype, _ in _RESULT_COLUMNS]
)
RESULT_LABELS = {name: label for name, _, label in _RESULT_COLUMNS}
RESULT_DOUBLE_COLUMNS = tuple(
    name for name, dtype, _ in _RESULT_COLUMNS if dtype == DOUBLE
)
FEATURE_COLUMNS = tuple(
    RESULT_SCHEMA.names[: RESULT_SCHEMA.names.index("eps_avg_recent")]
)
VALUATION_COLUMNS = tuple(
    RESULT_SCHEMA.names[
        len(FEATURE_COLUMNS) : RESULT_SCHEMA.names.index("preconditions")
    ]
)
