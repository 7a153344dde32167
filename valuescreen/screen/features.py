"""Derive the scaled and rounded features used for valuation and scoring from raw facts.

Each transform adds columns and preserves the existing ones, so it applies to facts of any grain:
per ticker, per ticker and cutoff, or per quote.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valuescreen.functions.numbers import round_exact, round_half_up, round_scaled
from valuescreen.functions.text import parse_displayed_number, parse_displayed_percent
from valuescreen.schemas import EPS_COLUMNS
from valuescreen.screen.facts import LINE_ITEMS

MILLION = 1e6

# Quote metrics converted to the screen's units. Null optional metrics default to 0.
SCALED_FEATURES = {
    "market_cap_bn": "zeroifnull(quote.market_cap) / 1e9",
    "pb": "zeroifnull(quote.price_to_book)",
    "dividend_yield_pct": "zeroifnull(quote.dividend_yield) * 100",
    "payout_ratio_pct": "zeroifnull(quote.payout_ratio) * 100",
    "roe_pct": "zeroifnull(quote.return_on_equity) * 100",
    "current_ratio": "zeroifnull(quote.current_ratio)",
    "total_debt_equity": "zeroifnull(quote.debt_to_equity) / 100",
    "price": "quote.current_price",
}
_PASSTHROUGH_FEATURES = {
    "company": "quote.short_name",
    "sector": "quote.sector_disp",
    "industry": "quote.industry_disp",
    "country": "quote.country",
    "eps_ttm": "quote.trailing_eps",
}


def with_quote_figures(facts: DataFrame) -> DataFrame:
    """Add the company profile, rounded metrics and price ratios derived from ``quote``."""
    # Round the metrics as one array. Rounding each column separately would make the generated
    # method too large for the JVM to JIT-compile, and scoring would take twice as long.
    rounded = F.transform(F.array(*map(F.expr, SCALED_FEATURES.values())), round_exact)
    feature_exprs = _PASSTHROUGH_FEATURES | {
        name: f"_rounded[{i}]" for i, name in enumerate(SCALED_FEATURES)
    }
    ratio_exprs = {
        "pe": "try_divide(price, eps_ttm)",
        "ep_pct": "try_divide(eps_ttm, price) * 100",
        # 22.5 is a P/E of 15 multiplied by a P/B of 1.5.
        "price_to_assets": "nanvl(sqrt(22.5 * eps_ttm * pb), NULL)",
    }
    return (
        facts.withColumn("_rounded", rounded)
        .withColumns({name: F.expr(expr) for name, expr in feature_exprs.items()})
        .withColumns(
            {name: round_scaled(F.expr(expr)) for name, expr in ratio_exprs.items()}
        )
        .drop("_rounded")
    )


def with_snapshot_figures(facts: DataFrame) -> DataFrame:
    """Add five-year EPS growth and long-term debt to equity, parsed from ``snapshot`` strings."""
    return facts.withColumns(
        {
            "eps_growth_5y_pct": parse_displayed_percent(F.col("snapshot.eps_past_5y")),
            "lt_debt_equity": parse_displayed_number(F.col("snapshot.lt_debt_eq")),
        }
    )


def latest_statement_amount(kind: str, column: str) -> Column:
    """Return a line item's amount in the latest statement, with no fallback to older periods."""
    return F.expr(
        f"if({column}_cell.period_end = {kind}_period, {column}_cell.amount, NULL)"
    )


def with_income(facts: DataFrame) -> DataFrame:
    """Add the revenue and pretax income from the latest income statement, in millions."""
    return facts.withColumns(_amounts_in_millions("income"))


def with_balance(facts: DataFrame) -> DataFrame:
    """Add the latest balance sheet line items and the working capital, in millions."""
    working_capital = round_half_up(
        F.col("current_assets_m") - F.col("current_liabilities_m")
    )
    balance_df = facts.withColumns(_amounts_in_millions("balance"))
    return balance_df.withColumn("net_current_assets_m", working_capital)


def with_dividend_record(facts: DataFrame) -> DataFrame:
    """Add ``first_action_year`` and ``dividends_since``, the year the dividend record starts.

    Any action with a dividend of 0, normally a split, restarts the record in the following year.
    Years without any action do not break it.
    """
    first_year = -F.col("negated_first_year")
    start_year = F.coalesce(F.col("last_zero_year") + 1, first_year)
    return facts.withColumns(
        {"first_action_year": first_year, "dividends_since": start_year}
    )


def with_eps_history(facts: DataFrame, year: int | Column) -> DataFrame:
    """Add ``eps_0`` to ``eps_9``, counting back from ``year``. Missing years are null."""
    eps_columns = {
        name: F.expr(f"try_element_at(eps_by_year, _year - {years_back})")
        for years_back, name in enumerate(EPS_COLUMNS)
    }
    return facts.withColumn("_year", F.lit(year)).withColumns(eps_columns).drop("_year")


def with_features(facts: DataFrame, year: int | Column) -> DataFrame:
    """Add all features required by the valuation and the rules."""
    # Transforms applied before ``with_quote_figures`` collapse into its projection, which runs
    # outside whole-stage codegen.
    return (
        facts.transform(with_eps_history, year)
        .transform(with_dividend_record)
        .transform(with_snapshot_figures)
        .transform(with_income)
        .transform(with_quote_figures)
        .transform(with_balance)
    )


def _amounts_in_millions(kind: str) -> dict[str, Column]:
    return {
        column: latest_statement_amount(kind, column) / MILLION
        for column in LINE_ITEMS[kind]
    }
