"""Validate raw provider responses and parse the valid ones into typed rows.

``validate_payloads`` parses each response once into a validation result and typed content. The
readers take its output, filter to the valid responses of their feed, and key every row by the
requested ticker, never by a symbol inside the response.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valuescreen.functions.json_values import (
    as_array,
    as_integer,
    to_nested_map,
    as_number,
    as_string,
    get_json_field,
    parse_object,
)
from valuescreen.functions.text import (
    leading_date,
    leading_year,
    concat_true_names,
    parse_date,
    parse_displayed_number,
    parse_displayed_percent,
    parse_number,
)
from valuescreen.schemas import TABLE_SCHEMAS
from valuescreen.sources.tables import Sources

FEEDS = ("quote", "snapshot", "income", "balance", "actions", "earnings")
STATEMENT_FEEDS = ("income", "balance")
ACTIONS_HEADER = "ticker,Date,Dividends,Stock Splits"

_BLANK_PATTERN = r"\A[ \t\r\n]*\z"
_NEWLINE_PATTERN = r"\r?\n"


class JsonField(NamedTuple):
    """Mapping from a provider's JSON key to an output column and its expected type."""

    key: str
    column: str
    as_type: Callable[[Column], Column]
    required: bool = False

    def read(self, variant_col: Column | str = "document") -> Column:
        """Extract the typed value from a variant column, or null if missing or of another type."""
        return self.as_type(get_json_field(variant_col, self.key))


# Provider JSON keys, in the column order of the stored tables.
_REPORTS_FIELD = JsonField("annualEarnings", "reports", as_array, required=True)
_REPORT_FIELDS = (
    JsonField("fiscalDateEnding", "fiscal_date_ending", as_string),
    JsonField("reportedEPS", "reported_eps", as_string),
)
FEED_SCHEMAS = {
    "quote": (
        JsonField("shortName", "short_name", as_string, required=True),
        JsonField("sectorDisp", "sector_disp", as_string, required=True),
        JsonField("industryDisp", "industry_disp", as_string, required=True),
        JsonField("country", "country", as_string, required=True),
        JsonField("marketCap", "market_cap", as_integer),
        JsonField("priceToBook", "price_to_book", as_number),
        JsonField("dividendYield", "dividend_yield", as_number),
        JsonField("payoutRatio", "payout_ratio", as_number),
        JsonField("trailingEps", "trailing_eps", as_number, required=True),
        JsonField("returnOnEquity", "return_on_equity", as_number),
        JsonField("currentRatio", "current_ratio", as_number),
        JsonField("debtToEquity", "debt_to_equity", as_number),
        JsonField("currentPrice", "current_price", as_number, required=True),
    ),
    "snapshot": (
        JsonField("EPS past 5Y", "eps_past_5y", as_string, required=True),
        JsonField("LT Debt/Eq", "lt_debt_eq", as_string, required=True),
    ),
    "earnings": (_REPORTS_FIELD,),
}


def validate_payloads(raw_df: DataFrame) -> DataFrame:
    """Parse each valid ``payload`` into typed ``content`` and set a ``reason`` on invalid ones.

    The reason is the first match among ``unknown_feed``, ``empty``, ``malformed`` and
    ``missing_field``, which also sets ``missing_keys``. Only invalid responses keep their raw text.
    Supports streaming input. Rows are validated independently, so duplicates are not removed.
    """
    feed = F.col("feed")
    payload = F.col("payload")
    document = F.col("document")
    is_matrix = F.forall(F.map_values("matrix"), lambda row: row.isNotNull())
    is_well_formed = (
        F.when(
            feed == "actions",
            payload.rlike(rf"\A{ACTIONS_HEADER}({_NEWLINE_PATTERN}|\z)"),
        )
        .when(feed.isin(*STATEMENT_FEEDS), document.isNotNull() & is_matrix)
        .otherwise(document.isNotNull())
    )
    missing_keys = F.coalesce(
        *(F.when(feed == name, _find_missing_keys(name)) for name in FEED_SCHEMAS)
    )
    reason = (
        F.when(~feed.isin(*FEEDS), "unknown_feed")
        .when(payload.isNull() | payload.rlike(_BLANK_PATTERN), "empty")
        .when(~is_well_formed, "malformed")
        .when(F.col("missing_keys") != "", "missing_field")
    )
    feed_cols = {
        name: F.when(feed == name, _build_struct(schema))
        for name, schema in FEED_SCHEMAS.items()
    }
    feed_cols["matrix"] = F.when(feed.isin(*STATEMENT_FEEDS), to_nested_map(document))
    # Catalyst inlines a plain projection into every filter that references it. Exploding a
    # one-element array prevents that, so the payload is parsed only once for all checks.
    parsed_df = raw_df.withColumn("document", F.explode(F.array(parse_object(payload))))
    return (
        parsed_df.withColumns(feed_cols)
        .withColumn("missing_keys", missing_keys)
        .withColumn("reason", reason)
        .withColumns(
            {
                "missing_keys": F.expr(
                    "if(reason = 'missing_field', missing_keys, NULL)"
                ),
                "content": F.when(F.isnull("reason"), _parse_content()),
                "payload": F.when(F.isnotnull("reason"), payload),
            }
        )
        .drop("document", *feed_cols)
    )


def deduplicate_responses(raw_df: DataFrame) -> DataFrame:
    """Run ``validate_payloads`` and deduplicate, shuffling parsed content instead of raw JSON."""
    return validate_payloads(raw_df).dropDuplicates(["feed", "payload_id"])


def get_valid_responses(checked: DataFrame, *feeds: str) -> DataFrame:
    """Return the valid responses for the given feeds, or for all feeds if none are given."""
    return checked.where(F.col("feed").isin(*(feeds or FEEDS)) & F.isnull("reason"))


def get_invalid_responses(checked: DataFrame) -> DataFrame:
    """Return the responses to quarantine, with their raw payload and rejection reason."""
    columns = [*TABLE_SCHEMAS["landed_payloads"].names, "reason", "missing_keys"]
    return checked.where("reason IS NOT NULL").select(*columns)


def read_quotes(checked: DataFrame) -> DataFrame:
    """Return one typed quote per valid response."""
    return _select_feed_fields(checked, "quote")


def read_snapshots(checked: DataFrame) -> DataFrame:
    """Return one snapshot per valid response, with both display strings and their parsed values."""
    return _select_feed_fields(checked, "snapshot").withColumns(
        {
            "eps_growth_5y_pct": parse_displayed_percent(F.col("eps_past_5y")),
            "lt_debt_equity": parse_displayed_number(F.col("lt_debt_eq")),
        }
    )


def read_statements(checked: DataFrame) -> DataFrame:
    """Return one row per dated cell of each statement matrix. Empty cells have a null amount."""
    return (
        _explode_statement_cells(checked)
        .where("period_end IS NOT NULL")
        .select(
            "payload_id",
            "ticker",
            F.col("feed").alias("statement_kind"),
            "line_item",
            "period_end",
            "amount",
            "fetched_at",
        )
    )


def undated_cells(checked: DataFrame) -> DataFrame:
    """Return the cells that ``read_statements`` drops because their period is not a valid date."""
    undated_df = _explode_statement_cells(checked).where("period_end IS NULL")
    cell_json = F.to_json(F.struct("line_item", "period", "amount"))
    return undated_df.select(*_bad_record_columns(cell_json, F.lit("no_date")))


def read_actions(checked: DataFrame) -> DataFrame:
    """Return one row per well-formed CSV line, dated in exchange time. The header is line 1."""
    return (
        _explode_action_lines(checked)
        .where("fault IS NULL")
        .select(
            "payload_id",
            "line_no",
            "ticker",
            "action_date",
            parse_number(F.get("fields", 2)).alias("dividend"),
            parse_number(F.get("fields", 3)).alias("split_ratio"),
        )
    )


def bad_action_lines(checked: DataFrame) -> DataFrame:
    """Return the non-blank CSV lines that ``read_actions`` drops."""
    return (
        _explode_action_lines(checked)
        .where(F.isnotnull("fault") & ~F.col("line").rlike(_BLANK_PATTERN))
        .select(
            *_bad_record_columns(F.to_json(F.struct("line_no", "line")), F.col("fault"))
        )
    )


def read_earnings(checked: DataFrame) -> DataFrame:
    """Return one row per annual report, numbered from 1, with raw strings, fiscal year and EPS."""
    return (
        get_valid_responses(checked, "earnings")
        .select("*", F.posexplode("content.reports").alias("index", "report"))
        .selectExpr(
            "payload_id", "index + 1 AS element_no", "ticker", "report.*", "fetched_at"
        )
        .withColumns(
            {
                "fiscal_year": leading_year(F.col("fiscal_date_ending")),
                "eps": parse_number(F.col("reported_eps")),
            }
        )
    )


def extract_payload_symbols(checked: DataFrame) -> DataFrame:
    """Return the ``symbol`` and requested ticker of each valid quote or earnings response."""
    responses_df = get_valid_responses(checked, "quote", "earnings")
    return responses_df.select("payload_id", "ticker", "feed", "content.symbol")


def to_source_tables(checked: DataFrame) -> Sources:
    """Convert valid responses to DataFrames matching the schemas of the five source tables."""
    tables = {
        "stock_quotes": read_quotes(checked).withColumnRenamed(
            "payload_id", "quote_id"
        ),
        "screener_snapshots": read_snapshots(checked).withColumnRenamed(
            "payload_id", "snapshot_id"
        ),
        "statement_cells": read_statements(checked),
        "corporate_actions": read_actions(checked),
        "annual_earnings": read_earnings(checked),
    }
    return Sources.from_tables(
        {name: df.select(*TABLE_SCHEMAS[name].names) for name, df in tables.items()}
    )


def _find_missing_keys(feed: str) -> Column:
    required_fields = (field for field in FEED_SCHEMAS[feed] if field.required)
    return concat_true_names(
        {field.key: F.isnull(f"{feed}.{field.column}") for field in required_fields}
    )


def _build_struct(
    fields: Sequence[JsonField], variant_col: Column | str = "document"
) -> Column:
    return F.struct(*(field.read(variant_col).alias(field.column) for field in fields))


def _parse_content() -> Column:
    """Build the ``content`` struct used by the readers, with one field per feed type."""

    def parse_amounts(_: Column, cells: Column) -> Column:
        return F.transform_values(cells, lambda _, cell: as_number(cell))

    return F.struct(
        "quote",
        "snapshot",
        F.transform_values("matrix", parse_amounts).alias("matrix"),
        F.when(F.col("feed") == "actions", F.col("payload")).alias("csv"),
        F.transform(
            "earnings.reports", lambda report: _build_struct(_REPORT_FIELDS, report)
        ).alias("reports"),
        as_string(get_json_field("document", "symbol")).alias("symbol"),
    )


def _select_feed_fields(checked: DataFrame, feed: str) -> DataFrame:
    return get_valid_responses(checked, feed).select(
        "payload_id", "ticker", "fetched_at", f"content.{feed}.*"
    )


def _explode_statement_cells(checked: DataFrame) -> DataFrame:
    return (
        get_valid_responses(checked, *STATEMENT_FEEDS)
        .select("*", F.explode("content.matrix").alias("line_item", "cells"))
        .select("*", F.explode("cells").alias("period", "amount"))
        .withColumn("period_end", parse_date(F.col("period")))
    )


def _explode_action_lines(checked: DataFrame) -> DataFrame:
    error_reason = F.when(F.size("fields") != 4, "field_count").when(
        F.isnull("action_date"), "no_date"
    )
    return (
        get_valid_responses(checked, "actions")
        .select(
            "*",
            F.posexplode(F.split("content.csv", _NEWLINE_PATTERN)).alias(
                "index", "line"
            ),
        )
        .where("index > 0")
        .withColumns({"line_no": F.col("index") + 1, "fields": F.split("line", ",")})
        .withColumn("action_date", leading_date(F.get("fields", 1)))
        .withColumn("fault", error_reason)
    )


def _bad_record_columns(record: Column, reason: Column) -> list[Column | str]:
    return [
        "payload_id",
        "ticker",
        "feed",
        record.alias("record"),
        reason.alias("reason"),
    ]
