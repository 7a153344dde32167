"""Queries that show the inputs and output of each screening step, for tracing a value's lineage."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from valuescreen.config import EPS_YEARS, ScreenConfig
from valuescreen.functions.text import (
    leading_year,
    parse_displayed_number,
    parse_displayed_percent,
    parse_number,
)
from valuescreen.operators.combining import salted_join, union_all
from valuescreen.queries.stages import all_results, dividend_record
from valuescreen.queries.standard import (
    YEAR,
    build_market_results,
    create_temp_destination,
    create_temp_sql_table,
    read_inputs,
)
from valuescreen.schemas import (
    EPS_COLUMNS,
    FEATURE_COLUMNS,
    QUOTE_FIELDS,
    SNAPSHOT_FIELDS,
)
from valuescreen.screen.assessment import score_facts, fill_nulls_with_nan
from valuescreen.screen.facts import (
    LINE_ITEMS,
    parse_earnings_reports,
    build_facts,
    is_zero_dividend,
    deduplicate_yearly_reports,
)
from valuescreen.screen.features import SCALED_FEATURES
from valuescreen.screen.rules import TESTS, count_bad_eps_years
from valuescreen.screen.validation import (
    REQUIRED_QUOTE_FIELDS,
    is_screenable,
    reject_reasons,
)
from valuescreen.sinks.history import read_history, to_display_labels, write_history
from valuescreen.sources.payloads import (
    to_source_tables,
    deduplicate_responses,
    extract_payload_symbols,
)
from valuescreen.sources.requests import get_distinct_tickers
from valuescreen.sources.tables import Sources, read_table


def tickers_to_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct tickers across all requests."""
    return get_distinct_tickers(read_table(spark, data_dir, "screen_requests"))


def landed_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid quote payloads into the ``stock_quotes`` schema."""
    return _read_landed_sources(spark, data_dir).quotes


def landed_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid snapshot payloads into the ``screener_snapshots`` schema."""
    return _read_landed_sources(spark, data_dir).snapshots


def landed_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the statement cells from valid income statement payloads."""
    return _read_landed_sources(spark, data_dir).statements.where(
        "statement_kind = 'income'"
    )


def landed_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the statement cells from valid balance sheet payloads."""
    return _read_landed_sources(spark, data_dir).statements.where(
        "statement_kind = 'balance'"
    )


def landed_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dividends and splits from valid corporate action payloads."""
    return _read_landed_sources(spark, data_dir).actions


def landed_earnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the annual reports from valid earnings payloads."""
    return _read_landed_sources(spark, data_dir).earnings


def answered_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payload's requested ticker and the symbol returned by the provider."""
    return extract_payload_symbols(_read_checked_responses(spark, data_dir))


def stored_and_landed_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union stored and landed quotes; each row populates only its own source's ID column."""
    new_quotes = _read_landed_sources(spark, data_dir).quotes.withColumnRenamed(
        "quote_id", "payload_id"
    )
    return union_all([read_table(spark, data_dir, "stock_quotes"), new_quotes])


def both_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each requested ticker's latest quote and latest snapshot, without validation."""
    return _build_requested_facts(spark, data_dir).select(
        "ticker",
        *(f"quote.{name}" for name in QUOTE_FIELDS),
        *(f"snapshot.{name}" for name in SNAPSHOT_FIELDS),
    )


def field_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each requested ticker for required fields and list any that are missing."""
    validation_columns = [
        is_screenable().alias("is_screenable"),
        reject_reasons().alias("reasons"),
    ]
    return _build_requested_facts(spark, data_dir).select("ticker", *validation_columns)


def company_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each screenable company's name, sector, industry and country."""
    return _select_screen_columns(
        spark, data_dir, "company", "sector", "industry", "country"
    )


def defaulted_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seven optional quote metrics, with nulls replaced by 0."""
    optional_fields = (
        name for name in QUOTE_FIELDS if name not in REQUIRED_QUOTE_FIELDS
    )
    filled_columns = (
        F.zeroifnull(f"quote.{name}").alias(name) for name in optional_fields
    )
    return _select_screen_columns(spark, data_dir, *filled_columns)


def scaled_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quote metrics scaled to billions, percentages and ratios, before rounding."""
    scaled_columns = (
        F.expr(expr).alias(name) for name, expr in SCALED_FEATURES.items()
    )
    return _select_screen_columns(spark, data_dir, *scaled_columns)


def rounded_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scaled quote metrics, rounded based on their exact binary value."""
    return _select_screen_columns(spark, data_dir, *SCALED_FEATURES)


def rounded_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three price ratios, rounded half to even after scaling."""
    return _select_screen_columns(spark, data_dir, "pe", "ep_pct", "price_to_assets")


def rounded_earnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten EPS values used in the valuation, rounded half away from zero."""
    return _select_screen_columns(spark, data_dir, *EPS_COLUMNS)


def parsed_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each snapshot's raw five-year EPS growth string and its parsed value."""
    value = parse_displayed_percent(F.col("eps_past_5y")).alias("eps_growth_5y_pct")
    snapshots = read_table(spark, data_dir, "screener_snapshots")
    return snapshots.select("snapshot_id", "ticker", "eps_past_5y", value)


def parsed_debt_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each snapshot's raw long-term debt-to-equity string and its parsed value."""
    value = parse_displayed_number(F.col("lt_debt_eq")).alias("lt_debt_equity")
    snapshots = read_table(spark, data_dir, "screener_snapshots")
    return snapshots.select("snapshot_id", "ticker", "lt_debt_eq", value)


def run_stamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's quote fetch time and the run timestamp shared by all rows."""
    return _select_screen_columns(spark, data_dir, "quote.fetched_at", "last_update")


def newest_period_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stored rows for the latest period of each ticker and statement type."""
    cells = read_table(spark, data_dir, "statement_cells")
    keys = ["ticker", "statement_kind"]
    latest_periods = cells.groupBy(*keys).agg(F.max("period_end").alias("period_end"))
    return salted_join(
        cells, latest_periods, latest_periods.columns, cells.columns
    ).select(*cells.columns)


def screened_line_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stored rows for the six statement line items used by the screen."""
    is_income_item, is_balance_item = (
        (F.col("statement_kind") == kind) & F.col("line_item").isin(*labels.values())
        for kind, labels in LINE_ITEMS.items()
    )
    return read_table(spark, data_dir, "statement_cells").where(
        is_income_item | is_balance_item
    )


def zero_dividend_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zero-dividend corporate actions, which reset the dividend record."""
    return read_table(spark, data_dir, "corporate_actions").where(is_zero_dividend())


def action_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each corporate action with its calendar year."""
    actions = read_table(spark, data_dir, "corporate_actions")
    return actions.withColumn("action_year", F.year("action_date"))


def first_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year of each ticker's earliest corporate action."""
    return dividend_record(spark, data_dir).select("ticker", "first_action_year")


def last_zero_dividends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest zero-dividend year for each ticker with any corporate action."""
    return dividend_record(spark, data_dir).select("ticker", "last_zero_year")


def record_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dividend record start year for each ticker with any corporate action."""
    return dividend_record(spark, data_dir).select("ticker", "dividends_since")


def report_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report's raw fiscal date string and its parsed year, if any."""
    year = leading_year(F.col("fiscal_date_ending")).alias("fiscal_year")
    reports = read_table(spark, data_dir, "annual_earnings")
    return reports.select("ticker", "fiscal_date_ending", year)


def report_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report's raw EPS string and its parsed value, if any."""
    value = parse_number(F.col("reported_eps")).alias("eps")
    reports = read_table(spark, data_dir, "annual_earnings")
    return reports.select("ticker", "fiscal_date_ending", "reported_eps", value)


def reports_up_to_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reports with a fiscal year up to and including the screening year."""
    return _read_dated_reports(spark, data_dir).where(F.col("fiscal_year") <= YEAR)


def reports_by_years_back(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated reports in the ten-year window, with offsets from the screening year."""
    reports = deduplicate_yearly_reports(read_table(spark, data_dir, "annual_earnings"))
    reports_with_offset = reports.withColumn("years_back", YEAR - F.col("fiscal_year"))
    return reports_with_offset.where(F.col("years_back").between(0, EPS_YEARS - 1))


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 39 feature columns derived from the five sources, before valuation."""
    return all_results(spark, data_dir).select(*FEATURE_COLUMNS)


def gap_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each company's missing metrics, which become NaN when ``gaps_as_nan`` is enabled."""
    features = fill_nulls_with_nan(feature_table(spark, data_dir))
    double_columns = (name for name, dtype in features.dtypes if dtype == "double")
    return features.select(
        "ticker", *(F.isnan(name).alias(name) for name in double_columns)
    )


def price_to_earnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the P/E ratio: price divided by trailing EPS."""
    return _select_screen_columns(spark, data_dir, "price", "eps_ttm", "pe")


def earnings_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trailing EPS as a percentage of the price."""
    return _select_screen_columns(spark, data_dir, "price", "eps_ttm", "ep_pct")


def asset_multiple(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price-to-assets metric, derived from trailing EPS and price-to-book."""
    return _select_screen_columns(spark, data_dir, "eps_ttm", "pb", "price_to_assets")


def working_capital(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current assets minus current liabilities."""
    input_columns = ["current_assets_m", "current_liabilities_m"]
    return _select_screen_columns(
        spark, data_dir, *input_columns, "net_current_assets_m"
    )


def recent_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean EPS of the three most recent years."""
    return _select_screen_columns(spark, data_dir, *EPS_COLUMNS[:3], "eps_avg_recent")


def older_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean EPS of the three oldest years."""
    return _select_screen_columns(spark, data_dir, *EPS_COLUMNS[-3:], "eps_avg_older")


def loss_and_gap_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the years with negative or missing EPS in the ten-year window."""
    return _select_screen_columns(
        spark, data_dir, *EPS_COLUMNS, count_bad_eps_years().alias("bad_eps_years")
    )


def absolute_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change from the older EPS mean to the recent EPS mean."""
    return _select_screen_columns(
        spark, data_dir, "eps_avg_recent", "eps_avg_older", "growth"
    )


def relative_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return EPS growth as a percentage of the older EPS mean."""
    return _select_screen_columns(
        spark, data_dir, "growth", "eps_avg_older", "growth_pct"
    )


def share_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intrinsic value per share."""
    return _select_screen_columns(
        spark, data_dir, "eps_0", "growth_pct", "intrinsic_value"
    )


def safety_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the margin of safety: intrinsic value divided by price."""
    return _select_screen_columns(
        spark, data_dir, "intrinsic_value", "price", "margin_of_safety"
    )


def entry_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum entry price per share."""
    return _select_screen_columns(
        spark, data_dir, "eps_ttm", "intrinsic_value", "max_entry_price"
    )


def eligibility_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each company meets the six preconditions."""
    quote_columns = ["pe", "pb", "market_cap_bn", "dividend_yield_pct"]
    snapshot_columns = ["eps_growth_5y_pct", "lt_debt_equity"]
    return _select_screen_columns(
        spark, data_dir, *quote_columns, *snapshot_columns, "preconditions"
    )


def income_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check pretax income against its minimum threshold."""
    return _select_screen_columns(spark, data_dir, "pretax_income_m", "test0")


def revenue_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check revenue against its minimum threshold."""
    return _select_screen_columns(spark, data_dir, "revenue_m", "test1")


def liquidity_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether current assets are at least twice current liabilities."""
    return _select_screen_columns(spark, data_dir, "current_ratio", "test2_1")


def debt_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether working capital exceeds long-term debt."""
    return _select_screen_columns(
        spark, data_dir, "long_term_debt_m", "net_current_assets_m", "test2_2"
    )


def steadiness_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether EPS is reported for all ten years with no losses."""
    return _select_screen_columns(spark, data_dir, *EPS_COLUMNS, "test3")


def dividend_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the dividend record covers twenty years."""
    return _select_screen_columns(spark, data_dir, "dividends_since", "test4")


def growth_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check ten-year earnings growth against its minimum threshold."""
    return _select_screen_columns(spark, data_dir, "growth_pct", "test5")


def earnings_multiple_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the P/E ratio against its limit."""
    return _select_screen_columns(spark, data_dir, "pe", "test6")


def asset_multiple_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the price-to-assets metric against its limit."""
    return _select_screen_columns(spark, data_dir, "price_to_assets", "test7")


def safety_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether intrinsic value exceeds the price."""
    return _select_screen_columns(spark, data_dir, "margin_of_safety", "test8")


def point_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of tests each company passes."""
    return _select_screen_columns(spark, data_dir, *TESTS, "test_points")


def labeled_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested tickers' results with display labels, in the fixed column order."""
    return to_display_labels(build_market_results(spark, data_dir))


def labeled_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the labeled results to Parquet and read them back."""
    return create_temp_destination(spark).write(
        "export", labeled_results(spark, data_dir)
    )


def history_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one run to a history table and read it back using a glob pattern."""
    history_path = create_temp_destination(spark).history
    write_history(build_market_results(spark, data_dir), history_path)
    return read_history(spark, f"{history_path}/*.*")


def sql_table_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one run to a SQL table and read all columns back."""
    table = create_temp_sql_table(spark)
    table.append(build_market_results(spark, data_dir))
    return table.read(spark)


def _read_checked_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicate_responses(read_table(spark, data_dir, "landed_payloads"))


def _read_landed_sources(spark: SparkSession, data_dir: str) -> Sources:
    return to_source_tables(_read_checked_responses(spark, data_dir))


def _read_dated_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_earnings_reports(read_table(spark, data_dir, "annual_earnings"))


def _build_requested_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    requests, sources = read_inputs(spark, data_dir)
    return build_facts(sources, get_distinct_tickers(requests))


def _select_screen_columns(
    spark: SparkSession, data_dir: str, *columns: Column | str
) -> DataFrame:
    """Select columns from the full screening plan; Spark prunes unused sources and steps."""
    facts = build_facts(Sources.read(spark, data_dir))
    return score_facts(facts, ScreenConfig(YEAR)).select("ticker", *columns)
