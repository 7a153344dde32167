"""Tests for analytics on edge cases and data distributions that are rare in the stored tables."""

import random
from datetime import timedelta

import pytest

from tests.awkward_market import write_tables
from tests.builders import (
    FETCHED_AT,
    index_by_ticker,
    build_company_rows,
    quote,
    sources,
    table,
)
from tests.compare import assert_matches_sql, assert_same_rows
from valuescreen import ScreenConfig
from valuescreen.analytics.companions import find_top_cooccurrences
from valuescreen.analytics.relative_value import compute_industry_mean_pe
from valuescreen.analytics.reports import (
    compute_capped_weights,
    compute_price_targets,
    rank_bargains,
)
from valuescreen.queries.catalog import discover_queries
from valuescreen.queries.sql import load_sql
from valuescreen.schemas import TABLE_SCHEMAS
from valuescreen.screen.assessment import score_facts
from valuescreen.screen.facts import build_facts
from valuescreen.session import create_local_dataframe
from valuescreen.sources.tables import read_table

pytestmark = pytest.mark.usefixtures("many_slices")


def test_cooccurrences_with_large_and_duplicate_lists(spark, tmp_path):
    rng = random.Random(7)
    tickers = [f"T{i}" for i in range(300)]
    ticker_lists = (
        [tickers] * 3 + [tickers[100:] + ["X", "Y"]] + [["X", "Y", "T1"]] * 40
    )
    ticker_lists += [rng.sample(tickers[:150], rng.randint(1, 30)) for _ in range(40)]
    requests = [
        (i, FETCHED_AT, ",".join(ticker_list), "2023")
        for i, ticker_list in enumerate(ticker_lists)
    ]
    rows = [
        dict(zip(TABLE_SCHEMAS["screen_requests"].names, request))
        for request in requests
    ]
    data_dir = write_tables(tmp_path, {"screen_requests": rows})
    actual_df = find_top_cooccurrences(
        read_table(spark, data_dir, "screen_requests"), chunk_size=8
    )
    assert_matches_sql(actual_df, load_sql("co_requested_tickers"), data_dir)


def test_cooccurrences_limit_shuffle_size_for_long_overlapping_lists(
    spark, shuffled_rows
):
    ticker_lists = [
        ",".join(f"T{n:05}" for n in range(start, start + 20_000))
        for start in (0, 100, 200)
    ]
    requests_df = create_local_dataframe(
        spark, "request_id long, tickers_list string", enumerate(ticker_lists)
    )
    shuffled_rows()
    rows = find_top_cooccurrences(requests_df).orderBy("place").collect()
    assert shuffled_rows() < 500_000
    assert len(rows) == 5 * 20_000

    def get_cooccurrences(ticker: str) -> list[tuple]:
        return [
            (int(row.companion[1:]), row.together)
            for row in rows
            if row.ticker == ticker
        ]

    assert get_cooccurrences("T00102") == [(i, 2) for i in (100, 101, 103, 104, 105)]
    assert get_cooccurrences("T12345") == [(i, 3) for i in range(200, 205)]


def test_target_price_is_highest_price_qualifying_for_buy_list(spark):
    base_quotes = {
        "BOOK": (60.0, 4.0),
        "EDGE": (60.0, 3.0),
        "DEAR": (99.0, 1.0),
        "FINE": (60.0, 1.0),
    }

    def score_at_prices(prices: dict[str, float]):
        companies = [
            build_company_rows(
                ticker,
                current_price=prices[ticker],
                price_to_book=pb * prices[ticker] / price,
            )
            for ticker, (price, pb) in base_quotes.items()
            if ticker in prices
        ]
        return score_facts(build_facts(sources(spark, *companies)), ScreenConfig(2023))

    targets_df = compute_price_targets(
        score_at_prices({ticker: price for ticker, (price, _) in base_quotes.items()})
    )
    targets = dict(targets_df.select("ticker", "target_price").collect())
    assert targets == {"BOOK": 44.92, "EDGE": 59.89, "DEAR": 75.0}
    assert set(index_by_ticker(rank_bargains(score_at_prices(targets)))) == set(targets)
    assert rank_bargains(
        score_at_prices({"BOOK": 44.93, "EDGE": 59.91, "DEAR": 75.01})
    ).isEmpty()


def test_issuer_buy_list_keeps_best_listing_per_issuer(spark, tmp_path):
    companies = [
        build_company_rows("HOME", short_name="Twin Co", quote_id=1),
        build_company_rows(
            "AWAY", short_name="Twin Co", quote_id=2, current_price=70.0
        ),
        build_company_rows("SOLO", quote_id=3, current_price=65.0),
    ]
    tables = {
        name: [row for company in companies for row in company[name]]
        for name in companies[0]
    }
    request = dict(
        zip(
            TABLE_SCHEMAS["screen_requests"].names,
            (1, FETCHED_AT, "HOME,AWAY,SOLO", "2023"),
        )
    )
    data_dir = write_tables(tmp_path, tables | {"screen_requests": [request]})
    assert discover_queries()["buy_list"](spark, data_dir).count() == 3
    buy_list_df = discover_queries()["issuer_buy_list"](spark, data_dir)
    assert dict(buy_list_df.select("ticker", "place").collect()) == {
        "HOME": 1,
        "SOLO": 2,
    }


@pytest.mark.parametrize("name", ["max_drawdown", "price_spikes", "profile_versions"])
def test_query_matches_sql_for_hot_ticker_with_duplicate_timestamps(
    spark, tmp_path, name
):
    rng = random.Random(11)
    quotes = [
        quote(
            "HOT",
            quote_id,
            FETCHED_AT + timedelta(seconds=rng.choice([0, rng.randrange(200)])),
            market_cap=quote_id // 50 + rng.randint(1, 9),
            current_price=rng.choice([0.1, 900.0, *map(float, range(50, 70))]),
            short_name=rng.choice("AAAAAAAB"),
        )
        for quote_id in range(1000)
    ]
    data_dir = write_tables(tmp_path, {"stock_quotes": quotes})
    assert_matches_sql(
        discover_queries()[name](spark, data_dir), load_sql(name), data_dir
    )


def test_clipping_removes_ratios_that_overflow_or_underflow(spark):
    quotes = [quote("A", quote_id) for quote_id in range(40)]
    quotes.append(quote("A", 40, current_price=1e300, trailing_eps=1e-300))
    quotes.append(quote("A", 41, current_price=1e-300, trailing_eps=1e300))
    mean_pe_df = compute_industry_mean_pe(table(spark, "stock_quotes", quotes))
    assert_same_rows(mean_pe_df.collect(), [("Tools", 2024, 42, 40, 12.0)])


def test_capped_weights_match_iterative_redistribution(spark):
    market_caps = {f"T{i}": 1.6 ** (i // 2) for i in range(60)}
    rows = [(ticker, "Erewhon", 7, value) for ticker, value in market_caps.items()]
    rows += [
        ("ALONE", "Oz", 10, 5.0),
        ("WEAK", "Oz", 6, 5.0),
        ("UNSIZED", "Oz", 9, 0.0),
    ]
    schema = "ticker string, country string, test_points int, market_cap_bn double"
    actual = index_by_ticker(
        compute_capped_weights(create_local_dataframe(spark, schema, rows))
    )

    max_weight = 3 / len(market_caps)
    weights = {
        ticker: value / sum(market_caps.values())
        for ticker, value in market_caps.items()
    }
    while max(weights.values()) > max_weight:
        uncapped = {
            ticker: weight for ticker, weight in weights.items() if weight < max_weight
        }
        scale = (1 - max_weight * (len(weights) - len(uncapped))) / sum(
            uncapped.values()
        )
        weights = {
            ticker: uncapped[ticker] * scale if ticker in uncapped else max_weight
            for ticker in weights
        }
    expected = weights | {"ALONE": 1.0}
    assert {ticker: row.weight for ticker, row in actual.items()} == pytest.approx(
        expected
    )


def test_buy_list_ranks_are_consecutive_with_many_ties(spark):
    rng = random.Random(13)
    rows = [
        (
            f"T{i}",
            rng.choice([7, 9]),
            rng.choice([1.0, 1.5]),
            "Co",
            "Tools",
            True,
            5.0,
            5.0,
        )
        for i in range(500)
    ]
    schema = """ticker string, test_points int, margin_of_safety double, company string,
        sector string, preconditions boolean, price double, max_entry_price double"""
    ranked_df = rank_bargains(create_local_dataframe(spark, schema, rows))
    ranks = dict(ranked_df.select("ticker", "place").collect())
    sorted_rows = sorted(rows, key=lambda row: (-row[1], -row[2], row[0]))
    assert ranks == {row[0]: rank for rank, row in enumerate(sorted_rows, start=1)}
