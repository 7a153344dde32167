"""Tests for backtests and market metrics using small, hand-computed examples."""

import math
from datetime import date, datetime

from tests.builders import action, quote, sources, table
from tests.compare import assert_same_rows
from valuescreen.analytics import backtests, markets
from valuescreen.analytics.reports import compare_runs
from valuescreen.screen.rules import RULES
from valuescreen.session import create_local_dataframe

QUARTERS = JANUARY, APRIL, JULY = [date(2023, month, 1) for month in (1, 4, 7)]
SCORES_SCHEMA = "ticker string, as_of date, test_points int"
OUTCOMES_SCHEMA = f"{SCORES_SCHEMA}, growth_factor double"


def make_monthly_quotes(spark, **market_caps: list[int | None]):
    quotes = [
        quote(ticker, 100 * i + month, datetime(2023, month, 15), market_cap=market_cap)
        for i, (ticker, series) in enumerate(market_caps.items())
        for month, market_cap in enumerate(series, start=1)
    ]
    return table(spark, "stock_quotes", quotes)


def test_growth_factor_adjusts_for_splits_and_dividends_in_period(spark):
    rows_by_table = {
        "stock_quotes": [
            quote("A", 1, datetime(2022, 12, 30), current_price=100.0),
            quote("A", 2, datetime(2023, 3, 30), current_price=58.0),
        ],
        "corporate_actions": [
            action("A", date(2023, 2, 1), 0.0, split_ratio=2.0),
            action("A", date(2023, 3, 1), 2.0),
            action("A", APRIL, 9.0),
        ],
    }
    scores_df = create_local_dataframe(spark, SCORES_SCHEMA, [("A", JANUARY, 7)])
    growth_df = backtests.with_growth_factor(
        scores_df, sources(spark, rows_by_table), [JANUARY], months=3
    )
    assert_same_rows(growth_df.collect(), [("A", JANUARY, 7, (58 + 2) / 50)])


def test_aggregates_returns_by_score(spark):
    growth_factors = {"A": 1.0, "B": 2.0, "C": 4.0, "D": 9.0}
    rows = [(ticker, JANUARY, 7, factor) for ticker, factor in growth_factors.items()]
    outcomes_df = create_local_dataframe(
        spark, OUTCOMES_SCHEMA, [*rows, ("E", JANUARY, 3, 0.5)]
    )
    expected = [(JANUARY, 7, 4, 4.0, 3.0), (JANUARY, 3, 1, 0.5, 0.5)]
    assert_same_rows(
        backtests.aggregate_returns_by_score(outcomes_df).collect(), expected
    )


def test_portfolio_rebalances_and_compounds_returns(spark):
    rows = [("A", JANUARY, 7, 1.5), ("B", JANUARY, 9, 0.9), ("A", APRIL, 6, 5.0)]
    rows += [("B", APRIL, 8, 0.25), ("C", APRIL, 10, 0.75)]
    portfolio_df = backtests.simulate_portfolio(
        create_local_dataframe(spark, OUTCOMES_SCHEMA, rows), QUARTERS
    )
    expected = [
        (JANUARY, 2, 2, 0, 1.2, 1.2),
        (APRIL, 2, 1, 1, 0.5, 0.6),
        (JULY, 0, 0, 2, 1.0, 0.6),
    ]
    assert_same_rows(portfolio_df.collect(), expected)


def test_score_transitions_include_added_and_removed_tickers(spark):
    rows = [("A", JANUARY, 5), ("A", APRIL, 6), ("B", JANUARY, 5), ("C", APRIL, 6)]
    transitions_df = backtests.count_score_transitions(
        create_local_dataframe(spark, SCORES_SCHEMA, rows), [JANUARY, APRIL]
    )
    expected = [(APRIL, 5, 6, 1, 0.5), (APRIL, 5, -1, 1, 0.5), (APRIL, -1, 6, 1, 1.0)]
    assert_same_rows(transitions_df.collect(), expected)


def test_compare_runs_lists_rules_with_changed_results(spark):
    def make_run_df(**passed_by_ticker: list[str]):
        schema = ", ".join(
            ["ticker string, test_points int", *(f"{r} boolean" for r in RULES)]
        )
        rows = [
            (ticker, len(passed), *(rule in passed for rule in RULES))
            for ticker, passed in passed_by_ticker.items()
        ]
        return create_local_dataframe(spark, schema, rows)

    previous_df = make_run_df(SAME=["test0"], SWAP=["test1"], GONE=["test3"])
    current_df = make_run_df(SAME=["test0"], SWAP=["test6"], NEW=["test4", "test8"])
    assert_same_rows(
        compare_runs(previous_df, current_df).collect(),
        [
            ("SWAP", 1, 1, "test6", "test1"),
            ("GONE", 1, None, "", "test3"),
            ("NEW", None, 2, "test4,test8", ""),
        ],
    )


def test_new_listing_does_not_change_index_level(spark):
    index_df = markets.compute_chained_index(
        make_monthly_quotes(spark, A=[100, 150, 100], B=[None, 850, 700])
    )
    assert_same_rows(
        index_df.drop("country", "sector").collect(),
        [(date(2023, 2, 1), 1, 1.5, 150.0), (date(2023, 3, 1), 2, 0.8, 120.0)],
    )


def test_beta_is_regression_slope_against_equal_weighted_market(spark):
    quotes_df = make_monthly_quotes(spark, WILD=[100, 800, 100], CALM=[100, 200, 100])
    base_volatility = math.log(2) * math.sqrt(2 * 12)
    expected = [
        ("WILD", 2, 1.5, 3 * base_volatility),
        ("CALM", 2, 0.5, base_volatility),
    ]
    assert_same_rows(markets.compute_betas(quotes_df, min_months=2).collect(), expected)
