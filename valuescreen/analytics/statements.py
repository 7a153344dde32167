"""Analyses of income statements and balance sheets."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from valuescreen.analytics.quotes import get_latest_quotes
from valuescreen.config import Limits
from valuescreen.functions.numbers import nan_to_null, safe_divide
from valuescreen.operators.ordered import OrderedGroups, agg_preceding
from valuescreen.operators.picking import get_max_per_key
from valuescreen.schemas import CELL_KEY
from valuescreen.screen.facts import LINE_ITEMS, get_latest_statement, statement_facts
from valuescreen.screen.features import (
    latest_statement_amount,
    with_balance,
    with_income,
)

# Days between two period ends that count as one year, allowing for 52- and 53-week years.
_SHORTEST_YEAR, _LONGEST_YEAR = 350, 380


def pivot_statements(cells: DataFrame) -> DataFrame:
    """Pivot to one row per ticker and period with the screen's six line items, in millions."""
    periods = with_balance(with_income(_aggregate_by_period(cells)))
    return periods.select(
        "ticker", "period_end", *LINE_ITEMS["income"], *LINE_ITEMS["balance"]
    )


def compute_yoy_growth(cells: DataFrame) -> DataFrame:
    """Compute year-over-year revenue growth, along with margin and leverage, for each period.

    Growth is null if no period ended a year earlier, as with a skipped year or a shortened period.
    """
    revenue = latest_statement_amount("income", "revenue_m")
    debt = latest_statement_amount("balance", "long_term_debt_m")
    assets = latest_statement_amount("balance", "total_assets_m")
    periods = _aggregate_by_period(cells).select(
        "ticker",
        "period_end",
        revenue.alias("revenue"),
        safe_divide(
            latest_statement_amount("income", "pretax_income_m"), revenue
        ).alias("pretax_margin"),
        safe_divide(debt, assets).alias("debt_to_assets"),
    )
    ticker_window = Window.partitionBy("ticker").orderBy(F.unix_date("period_end"))
    prior_year_window = ticker_window.rangeBetween(-_LONGEST_YEAR, -_SHORTEST_YEAR)
    prior_period = F.max(F.struct("period_end", "revenue", "pretax_margin")).over(
        prior_year_window
    )
    return periods.withColumn("prior", prior_period).select(
        "ticker",
        "period_end",
        F.col("prior.period_end").alias("prior_period_end"),
        safe_divide(F.col("revenue"), F.col("prior.revenue")).alias("revenue_factor"),
        "pretax_margin",
        F.col("prior.pretax_margin").alias("prior_margin"),
        "debt_to_assets",
    )


def find_restatements(cells: DataFrame) -> DataFrame:
    """Return each change to a statement cell, including to or from null, numbered in fetch order."""
    versions = get_max_per_key(
        cells, [*CELL_KEY, "fetched_at"], {"amount": nan_to_null("amount")}
    )
    changes = (
        OrderedGroups.of(versions, CELL_KEY, ["fetched_at"])
        .with_running(previous=agg_preceding(F.max, F.struct("fetched_at", "amount")))
        .where("previous IS NOT NULL AND previous.amount IS DISTINCT FROM amount")
        .numbered()
    )
    return changes.rows.select(
        *CELL_KEY,
        F.col("position").cast("int").alias("change_no"),
        F.col("previous.fetched_at").alias("previous_at"),
        F.col("fetched_at").alias("restated_at"),
        F.col("previous.amount").alias("old_amount"),
        F.col("amount").alias("new_amount"),
    )


def reconcile_current_ratio(
    quotes: DataFrame,
    cells: DataFrame,
    limits: Limits = Limits(),
    tolerance: float = 0.1,
) -> DataFrame:
    """Reconcile the quoted current ratio, which the screen uses, with the latest balance sheet."""
    quoted_ratios = get_latest_quotes(quotes, "current_ratio").select(
        "ticker", F.col("current_ratio").alias("quoted_ratio")
    )
    balance_sheets = get_latest_statement(cells, "balance")
    computed_ratio = safe_divide(
        latest_statement_amount("balance", "current_assets_m"),
        latest_statement_amount("balance", "current_liabilities_m"),
    )
    sheet_ratios = balance_sheets.select("ticker", computed_ratio.alias("sheet_ratio"))
    quoted = F.col("quoted_ratio")
    sheet = F.col("sheet_ratio")
    threshold = limits.min_current_ratio
    status = (
        F.when(quoted.isNull() & sheet.isNull(), "neither")
        .when(sheet.isNull(), "quote_only")
        .when(quoted.isNull(), "sheet_only")
        .when((quoted >= threshold) != (sheet >= threshold), "flips_test")
        .when(F.abs(quoted - sheet) > tolerance * F.abs(sheet), "differs")
        .otherwise("agrees")
    )
    return quoted_ratios.join(sheet_ratios, "ticker", "full").withColumn(
        "verdict", status
    )


def _aggregate_by_period(cells: DataFrame) -> DataFrame:
    supported_cells = cells.where(F.col("statement_kind").isin(*LINE_ITEMS))
    return get_max_per_key(supported_cells, ["ticker", "period_end"], statement_facts())
