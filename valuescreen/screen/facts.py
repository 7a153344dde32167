"""Aggregate each source into the per-ticker facts that the screen needs.

Every fact is defined so that its maximum is the value to keep, typically as a struct with the
ordering fields first. A plain ``max`` therefore handles late-arriving rows, restatements and
duplicates in one aggregation with a map-side combine, and a running ``max`` gives the same facts
at past points in time.
"""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valuescreen.functions.numbers import round_half_up
from valuescreen.functions.text import leading_year, parse_number
from valuescreen.operators.as_of import Observations, get_max_at_cutoffs
from valuescreen.operators.combining import join_all
from valuescreen.operators.picking import prefilter_latest_candidates, get_max_per_key
from valuescreen.schemas import (
    QUOTE_FIELDS,
    QUOTE_ORDER,
    SNAPSHOT_FIELDS,
    SNAPSHOT_ORDER,
)
from valuescreen.sources.tables import Sources

# Maps each result column to the provider's line item label, grouped by statement kind.
LINE_ITEMS = {
    "income": {
        "revenue_m": "Total Revenue",
        "pretax_income_m": "Pretax Income",
    },
    "balance": {
        "total_assets_m": "Total Assets",
        "current_assets_m": "Current Assets",
        "current_liabilities_m": "Current Liabilities",
        "long_term_debt_m": "Long Term Debt",
    },
}

FactColumns = dict[str, Column]


def quote_facts() -> FactColumns:
    """Define ``quote``, the latest quote record. Nulls are never filled from older quotes."""
    return {"quote": F.struct(*QUOTE_ORDER, *QUOTE_FIELDS)}


def snapshot_facts() -> FactColumns:
    """Define ``snapshot``, the latest snapshot record."""
    return {"snapshot": F.struct(*SNAPSHOT_ORDER, *SNAPSHOT_FIELDS)}


def statement_facts(kinds: Iterable[str] = tuple(LINE_ITEMS)) -> FactColumns:
    """Define ``<kind>_period`` per statement kind and ``<column>_cell`` per tracked line item.

    ``<kind>_period`` is the latest period across all line items of that kind. Each cell is the
    line item's row with the latest period, with ties broken by latest fetch, then largest amount.
    """
    version = "struct(period_end, fetched_at, nanvl(amount, NULL) AS amount)"
    facts = {}
    for kind in kinds:
        kind_filter = f"statement_kind = '{kind}'"
        facts[f"{kind}_period"] = f"if({kind_filter}, period_end, NULL)"
        for column, label in LINE_ITEMS[kind].items():
            facts[f"{column}_cell"] = (
                f"if(line_item = '{label}' AND {kind_filter}, {version}, NULL)"
            )
    return {name: F.expr(expr) for name, expr in facts.items()}


def is_zero_dividend() -> Column:
    """Return whether a corporate action has a dividend of exactly 0, as a stock split does."""
    return F.col("dividend") == 0


def action_facts() -> FactColumns:
    """Define the year of the first corporate action and of the last zero-dividend action.

    The first year is negated so that ``max`` selects the earliest one.
    """
    year = F.year("action_date")
    return {
        "negated_first_year": -year,
        "last_zero_year": F.when(is_zero_dividend(), year),
    }


def parse_earnings_reports(earnings: DataFrame) -> DataFrame:
    """Parse ``fiscal_year`` and a nullable numeric ``eps``, dropping rows with no fiscal year."""
    parsed_columns = {
        "fiscal_year": leading_year(F.col("fiscal_date_ending")),
        "eps": parse_number(F.col("reported_eps")),
    }
    return earnings.withColumns(parsed_columns).where("fiscal_year IS NOT NULL")


def report_version() -> Column:
    """Return a struct that orders earnings reports by fiscal date, then fetch time, then EPS."""
    return F.struct("fiscal_date_ending", "fetched_at", "eps")


def deduplicate_yearly_reports(earnings: DataFrame) -> DataFrame:
    """Return the latest report for each ticker and fiscal year, even if its EPS is null."""
    keys = ["ticker", "fiscal_year"]
    latest_df = get_max_per_key(
        parse_earnings_reports(earnings), keys, {"report": report_version()}
    )
    return latest_df.select(*keys, "report.fiscal_date_ending", "report.eps")


def build_eps_by_year(earnings: DataFrame) -> DataFrame:
    """Build ``eps_by_year`` for each ticker: a map from four-digit fiscal year to rounded EPS."""
    entry = F.struct("fiscal_year", round_half_up(F.col("eps")))
    eps_map = F.map_from_entries(F.collect_list(entry))
    return (
        deduplicate_yearly_reports(earnings)
        .groupBy("ticker")
        .agg(eps_map.alias("eps_by_year"))
    )


def aggregate_facts_per_ticker(df: DataFrame, facts: FactColumns) -> DataFrame:
    """Return the maximum of each fact for each ticker."""
    return get_max_per_key(df, ["ticker"], facts)


def get_latest_statement(statements: DataFrame, kind: str) -> DataFrame:
    """Return the latest facts of one statement kind, for the tickers that have that kind."""
    return aggregate_facts_per_ticker(
        statements.where(F.col("statement_kind") == kind), statement_facts([kind])
    )


def drop_superseded_rows(sources: Sources) -> Sources:
    """Filter out superseded rows without changing the current facts.

    Spark uses a sort-based aggregation for the ``max`` of a struct, but not of a date or
    timestamp. Prefiltering on the time column keeps most of a long history out of that sort.
    """
    line_item_filters = [
        (F.col("statement_kind") == kind) & label_filter
        for kind, labels in LINE_ITEMS.items()
        for label_filter in (
            F.lit(True),
            *(F.col("line_item") == label for label in labels.values()),
        )
    ]
    return sources._replace(
        quotes=prefilter_latest_candidates(sources.quotes, "ticker", "fetched_at"),
        snapshots=prefilter_latest_candidates(
            sources.snapshots, "ticker", "fetched_at"
        ),
        statements=prefilter_latest_candidates(
            sources.statements, "ticker", "period_end", line_item_filters
        ),
    )


def build_facts(sources: Sources, tickers: DataFrame | None = None) -> DataFrame:
    """Build the current facts for the given distinct ``tickers``, or for every quoted ticker.

    The result has one row per ticker and is valid for any screening year. Each source is
    aggregated before it is joined, so the joins are one-to-one, free of skew, and reuse the
    partitioning of the aggregations. Spark prunes the join and the scan of any source whose facts
    a query does not use.
    """
    fact_dfs = [
        aggregate_facts_per_ticker(sources.quotes, quote_facts()),
        aggregate_facts_per_ticker(sources.snapshots, snapshot_facts()),
        aggregate_facts_per_ticker(sources.statements, statement_facts()),
        aggregate_facts_per_ticker(sources.actions, action_facts()),
        build_eps_by_year(sources.earnings),
    ]
    return join_all(
        fact_dfs if tickers is None else [tickers, *fact_dfs], "ticker", "left"
    )


def build_facts_at_cutoffs(
    sources: Sources, cutoffs: Sequence[date], fiscal_years: Sequence[int]
) -> DataFrame:
    """Build point-in-time facts for each ticker at the start of each cutoff date (``as_of``)."""
    version = report_version()
    fiscal_year = F.col("fiscal_year")
    report_facts = {
        f"report_{year}": F.when(fiscal_year == year, version) for year in fiscal_years
    }
    earnings_df = parse_earnings_reports(sources.earnings).withColumn(
        "eps", round_half_up(F.col("eps"))
    )
    observations = [
        Observations(sources.quotes, "fetched_at", quote_facts()),
        Observations(sources.snapshots, "fetched_at", snapshot_facts()),
        Observations(sources.statements, "fetched_at", statement_facts()),
        Observations(sources.actions, "action_date", action_facts()),
        Observations(earnings_df, "fetched_at", report_facts),
    ]
    eps_map = F.map_from_arrays(
        F.lit(list(fiscal_years)), F.array(*(f"{name}.eps" for name in report_facts))
    )
    facts = get_max_at_cutoffs(observations, "ticker", cutoffs)
    return facts.withColumn("eps_by_year", eps_map).drop(*report_facts)
