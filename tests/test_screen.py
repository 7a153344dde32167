"""Tests for the screening logic against hand-computed expected results."""

from dataclasses import replace
from datetime import UTC, date, datetime

import pytest

from tests.builders import (
    FETCHED_AT,
    PASSING_DIVIDENDS,
    PASSING_EPS,
    PASSING_LINE_ITEMS,
    index_by_ticker,
    cell,
    build_company_rows,
    quote,
    report,
    sources,
    omit_keys,
)
from valuescreen import Limits, ScreenConfig, Sources, rescore, screen_results
from valuescreen.schemas import RESULT_SCHEMA
from valuescreen.screen.assessment import screen_facts
from valuescreen.screen.facts import build_facts
from valuescreen.session import create_local_dataframe, overridden

RUN_AT = datetime(2024, 5, 1)
CONFIG = ScreenConfig(2023, RUN_AT)
OLDEST_YEARS = (2014, 2015, 2016)
OPTIONAL_FIELDS = ["market_cap", "price_to_book", "dividend_yield", "payout_ratio"]
OPTIONAL_FIELDS += ["return_on_equity", "current_ratio", "debt_to_equity"]

# Each case: (overrides to the passing company, points, points with gaps_as_nan, expected values).
CASES = {
    "GOOD": (
        {},
        10,
        10,
        {
            "pe": 12.0,
            "ep_pct": 8.33,
            "price_to_assets": 12.99,
            "net_current_assets_m": 3000.0,
            "dividends_since": 1995,
            "eps_avg_recent": 4.5,
            "eps_avg_older": 2.0,
            "growth": 2.5,
            "growth_pct": 125.0,
            "intrinsic_value": 136.36,
            "margin_of_safety": 2.27,
            "max_entry_price": 75.0,
            "preconditions": True,
            "last_update": RUN_AT,
        },
    ),
    "EDGE": (
        {
            "lines": PASSING_LINE_ITEMS
            | {"Pretax Income": 5e7, "Total Revenue": 6e8, "Long Term Debt": 3e9},
            "dividends": {2003: 0.1},
            "current_ratio": 2.0,
            "current_price": 75.0,
        },
        8,
        8,
        {"test2_2": False, "test6": False},
    ),
    "NOSTMT": ({"lines": {}}, 7, 9, {"test0": None, "revenue_m": None}),
    "NOLIAB": (
        {"lines": omit_keys(PASSING_LINE_ITEMS, "Current Liabilities")},
        9,
        10,
        {"test2_2": None},
    ),
    "NODEBT": (
        {"lines": omit_keys(PASSING_LINE_ITEMS, "Long Term Debt")},
        9,
        9,
        {"test2_2": None},
    ),
    "SHORT": (
        {"eps": omit_keys(PASSING_EPS, *range(2014, 2019))},
        7,
        9,
        {"max_entry_price": None},
    ),
    "GAP": (
        {"eps": omit_keys(PASSING_EPS, 2019) | {2013: 1.0, 2024: 9.0}},
        9,
        9,
        {"eps_0": 5.0, "eps_4": None, "eps_9": 1.5, "test3": False},
    ),
    "SPLIT": (
        {"dividends": PASSING_DIVIDENDS | {2020: 0.0}},
        9,
        9,
        {"dividends_since": 2021},
    ),
    "OLDSPLIT": ({"dividends": {1999: 0.0}}, 10, 10, {"dividends_since": 2000}),
    "NOACT": ({"dividends": {}}, 9, 9, {"first_action_year": None, "test4": False}),
    "LOSS": (
        {"trailing_eps": -2.0},
        9,
        9,
        {"pe": -30.0, "test6": True, "price_to_assets": None, "max_entry_price": -30.0},
    ),
    "ZEROEPS": ({"trailing_eps": 0.0}, 9, 9, {"pe": None, "test7": True}),
    "ZEROBASE": (
        {"eps": PASSING_EPS | dict.fromkeys(OLDEST_YEARS, 0.0)},
        8,
        8,
        {"test3": True, "growth_pct": None, "max_entry_price": None},
    ),
    "NEGBASE": (
        {"eps": PASSING_EPS | dict.fromkeys(OLDEST_YEARS, -1.0)},
        7,
        7,
        {"growth_pct": -550.0, "intrinsic_value": -538.64},
    ),
    "SPARSE": (
        {
            "shown": {"eps_past_5y": "-", "lt_debt_eq": "-"},
            **dict.fromkeys(OPTIONAL_FIELDS),
        },
        9,
        9,
        {
            "pb": 0.0,
            "lt_debt_equity": 0.0,
            "test7": True,
            "test2_1": False,
            "preconditions": False,
        },
    ),
}


@pytest.fixture(scope="module")
def cases(spark) -> Sources:
    return sources(
        spark,
        *(build_company_rows(ticker, **case[0]) for ticker, case in CASES.items())
    )


@pytest.fixture(scope="module")
def results(cases) -> dict:
    return index_by_ticker(screen_results(cases, CONFIG))


@pytest.mark.parametrize("ticker", CASES)
def test_results_match_hand_computed_values(results, ticker):
    _, expected_points, _, expected = CASES[ticker]
    assert results[ticker].test_points == expected_points
    assert {name: results[ticker][name] for name in expected} == expected


def test_gaps_as_nan_earn_points_but_are_stored_as_null(cases):
    scored = index_by_ticker(
        screen_results(cases, ScreenConfig(2023, gaps_as_nan=True))
    )
    assert {ticker: row.test_points for ticker, row in scored.items()} == {
        ticker: case[2] for ticker, case in CASES.items()
    }
    assert (scored["SHORT"].max_entry_price, scored["SHORT"].intrinsic_value) == (
        75.0,
        None,
    )
    assert scored["ZEROBASE"].max_entry_price is None


def test_result_is_independent_of_other_tickers(spark, results):
    single_ticker_df = screen_results(
        sources(spark, build_company_rows("SHORT", **CASES["SHORT"][0])), CONFIG
    )
    assert single_ticker_df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in RESULT_SCHEMA
    ]
    assert single_ticker_df.collect() == [results["SHORT"]]


def test_results_are_independent_of_duplicates_partitioning_and_ansi_mode(
    spark, cases, results
):
    duplicated_sources = Sources._make(df.union(df).repartition(3) for df in cases)
    with overridden(spark, {"spark.sql.ansi.enabled": "false"}):
        assert index_by_ticker(screen_results(duplicated_sources, CONFIG)) == results


def test_uses_latest_period_even_if_line_items_are_missing(spark):
    newer_rows = {
        "statement_cells": [cell("A", "Net Income", 1.0, period_end=date(2024, 1, 31))]
    }
    row = screen_results(
        sources(spark, build_company_rows("A"), newer_rows), CONFIG
    ).first()
    assert (row.revenue_m, row.pretax_income_m, row.total_assets_m) == (
        None,
        None,
        20000.0,
    )


def test_uses_latest_fiscal_date_within_each_year(spark):
    midyear_rows = {
        "annual_earnings": [report("A", "2023-06-30", 9.0, datetime(2025, 1, 1))]
    }
    row = screen_results(
        sources(spark, build_company_rows("A"), midyear_rows), CONFIG
    ).first()
    assert (row.eps_0, row.eps_9) == (5.0, 1.5)


@pytest.mark.parametrize(
    ("strict", "only_if_strict"),
    [(False, {}), (True, {"THIN": "current_ratio,lt_debt_eq"})],
)
def test_every_ticker_is_scored_or_rejected_with_all_reasons(
    spark, strict, only_if_strict
):
    invalid_rows = {
        "stock_quotes": [quote("BAD", 2, FETCHED_AT, country=None, current_price=None)]
    }
    market = sources(
        spark,
        build_company_rows("GOOD"),
        build_company_rows("BAD", shown={"eps_past_5y": None}),
        build_company_rows("THIN", current_ratio=None, shown={"lt_debt_eq": "-"}),
        invalid_rows,
    )
    tickers = {"GOOD", "BAD", "THIN", "good"}
    facts_df = build_facts(
        market, create_local_dataframe(spark, "ticker string", zip(tickers))
    )
    scored_df, rejects_df = screen_facts(facts_df, ScreenConfig(2023, strict=strict))
    expected = {
        "BAD": "country,current_price,eps_past_5y",
        "good": "no_quote,no_snapshot",
    }
    assert dict(rejects_df.collect()) == expected | only_if_strict
    assert set(index_by_ticker(scored_df)) == tickers - set(expected | only_if_strict)


def test_rescore_matches_full_recompute(cases):
    limits = Limits(max_pe=10, base_multiple=7, eligible_pb=1)
    expected_df = screen_results(
        cases, ScreenConfig(2023, RUN_AT, limits, mean_years=5)
    )
    rescored_df = rescore(screen_results(cases, CONFIG), limits, mean_years=5)
    assert index_by_ticker(rescored_df.select(*RESULT_SCHEMA.names)) == index_by_ticker(
        expected_df
    )


@pytest.mark.parametrize(
    "settings", [{"year": "2023"}, {"mean_years": 6}, {"run_at": datetime.now(UTC)}]
)
def test_invalid_config_raises_value_error(settings):
    with pytest.raises(ValueError):
        replace(CONFIG, **settings)
