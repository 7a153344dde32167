"""Queries on each company's statements, earnings, dividends and profile."""

from pyspark.sql import DataFrame, SparkSession

from valuescreen.analytics import dividends, earnings, listings, statements
from valuescreen.queries.standard import YEAR, create_temp_destination
from valuescreen.sources.tables import read_table, read_tables


def statement_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot statement line items into one row per company and period."""
    return statements.pivot_statements(read_table(spark, data_dir, "statement_cells"))


def statement_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year revenue growth, margin and leverage for every reported period."""
    return statements.compute_yoy_growth(read_table(spark, data_dir, "statement_cells"))


def statement_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find statement values that were restated in a later fetch."""
    return statements.find_restatements(read_table(spark, data_dir, "statement_cells"))


def current_ratio_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the quoted current ratio with the balance sheet."""
    tables = read_tables(spark, data_dir, "stock_quotes", "statement_cells")
    return statements.reconcile_current_ratio(*tables)


def last_ten_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's ten latest annual reports up to the screening year."""
    return earnings.get_latest_reports(
        read_table(spark, data_dir, "annual_earnings"), YEAR
    )


def valuation_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's earnings-based valuation for every year of its history."""
    return earnings.compute_yearly_valuations(
        read_table(spark, data_dir, "annual_earnings")
    )


def eps_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trend and stability of each company's last ten years of earnings."""
    return earnings.compute_earnings_stability(
        read_table(spark, data_dir, "annual_earnings"), YEAR
    )


def dividend_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare streaks of consecutive dividend years with the screen's twenty-year test."""
    return dividends.find_dividend_streaks(
        read_table(spark, data_dir, "corporate_actions"), YEAR
    )


def profile_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the change history of each company's name, sector, industry and country."""
    versions = listings.build_profile_history(
        read_table(spark, data_dir, "stock_quotes")
    )
    return create_temp_destination(spark).write("profile_versions", versions)


def precondition_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which each company met the eligibility preconditions."""
    tables = read_tables(spark, data_dir, "stock_quotes", "screener_snapshots")
    return listings.find_eligibility_periods(*tables)


def issuer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group listings by issuer, accounting for name changes."""
    return listings.resolve_issuers(read_table(spark, data_dir, "stock_quotes"))
