"""Tests for batch job outputs, failure recovery and idempotency."""

from datetime import date, datetime, timedelta
from itertools import islice

import pytest

from tests.builders import (
    FETCHED_AT,
    action,
    build_payload,
    index_by_ticker,
    cell,
    build_company_rows,
    quote,
    response,
    snapshot,
    sources,
    table,
)
from tests.compare import assert_same_rows
from valuescreen import (
    Destination,
    RejectedTickersError,
    ScreenConfig,
    SourceStore,
    read_history,
    run_screen,
    screen_results,
    typed_lists,
)
from valuescreen.plans import compaction
from valuescreen.plans.audit import audit
from valuescreen.plans.backfill import backfill
from valuescreen.plans.currency import run_screen_in_base_currency
from valuescreen.plans.market import materialize_requested_facts, prune_sources
from valuescreen.plans.merges import merge_cells, replace_histories
from valuescreen.plans.payloads import run_screen_from_payloads
from valuescreen.plans.refresh import refresh_results
from valuescreen.plans.requests import serve_requests
from valuescreen.plans.series import YearlySeries
from valuescreen.schemas import ACTION_KEY, CELL_KEY, RESULT_SCHEMA, TABLE_SCHEMAS
from valuescreen.screen.facts import build_facts
from valuescreen.session import create_local_dataframe, overridden
from valuescreen.sinks.batch_table import BatchTable, KeyedTable
from valuescreen.sources.payloads import ACTIONS_HEADER

CONFIG = ScreenConfig(2023, datetime(2024, 5, 1))
ONE_DAY = timedelta(days=1)


@pytest.fixture
def destination(tmp_path) -> Destination:
    return Destination(str(tmp_path))


def read_output(spark, destination: Destination, output_name: str):
    return spark.read.parquet(destination.path(output_name))


def test_run_screen_writes_results_and_timestamped_rejects(spark, destination):
    market = sources(spark, build_company_rows("A"), build_company_rows("UNASKED"))
    run_screen(typed_lists(spark, ["A, A", "NOPE,A"]), market, CONFIG, destination)
    assert list(index_by_ticker(read_history(spark, destination.history))) == ["A"]
    rejects = read_output(spark, destination, "rejects").collect()
    assert rejects == [("NOPE", "no_quote,no_snapshot", CONFIG.run_at)]


def test_fail_on_reject_raises_and_writes_nothing(spark, destination, tmp_path):
    config = ScreenConfig(2023, fail_on_reject=True)
    market = sources(spark, build_company_rows("A"))
    with pytest.raises(RejectedTickersError, match="NOPE"):
        run_screen(typed_lists(spark, ["A,NOPE"]), market, config, destination)
    assert not list(tmp_path.iterdir())


def test_invalid_payloads_are_quarantined_without_affecting_valid_ones(
    spark, destination
):
    # The invalid payloads are synthetic test data.
    payloads = [
        response(1, "A", "quote", build_payload("quote", quote("A"))),
        response(2, "A", "quote", "<html>", FETCHED_AT + ONE_DAY),
        response(3, "A", "snapshot", build_payload("snapshot", snapshot("A"))),
        response(4, "A", "earnings", {"annualEarnings": []}),
        response(5, "B", "quote", build_payload("quote", quote("B"))),
        response(6, "C", "earnings", {"Note": "quota used up"}),
    ]
    run_screen_from_payloads(
        table(spark, "landed_payloads", payloads * 2), CONFIG, destination
    )
    history_df = read_history(spark, destination.history)
    assert history_df.select("ticker", "price", "eps_0").collect() == [
        ("A", 60.0, None)
    ]
    assert dict(
        read_output(spark, destination, "rejects").drop("last_update").collect()
    ) == {
        "B": "no_snapshot,no_earnings",
        "C": "no_quote,no_snapshot,no_earnings",
    }
    quarantine_df = read_output(spark, destination, "quarantine").select(
        "payload_id", "reason"
    )
    assert_same_rows(quarantine_df.collect(), [(2, "malformed"), (6, "missing_field")])


def test_serve_requests_writes_results_and_invalid_requests_separately(
    spark, destination
):
    raw_requests = [(1, FETCHED_AT, "A,NOPE", " 2022"), (2, FETCHED_AT, "A", "FY2023")]
    rows = [
        dict(zip(TABLE_SCHEMAS["screen_requests"].names, request))
        for request in raw_requests
    ]
    requests_df = table(spark, "screen_requests", rows)
    serve_requests(
        requests_df, sources(spark, build_company_rows("A")), CONFIG, destination
    )
    history_df = read_output(spark, destination, "request_history")
    assert history_df.columns == ["request_id", "screen_year", *RESULT_SCHEMA.names]
    assert history_df.select("request_id", "screen_year", "eps_0").collect() == [
        (1, 2022, 4.5)
    ]
    invalid_df = read_output(spark, destination, "invalid_requests")
    assert invalid_df.select("screen_year", "reason").collect() == [
        ("FY2023", "invalid_year")
    ]


@pytest.mark.parametrize("writes_before_stop", [2, 3])
def test_yearly_series_resumes_after_last_completed_write(
    spark, tmp_path, writes_before_stop
):
    configs = [ScreenConfig(2022), ScreenConfig(2023)]
    job_args = (
        typed_lists(spark, ["A"]),
        sources(spark, build_company_rows("A")),
        configs,
    )
    completed = list(
        islice(YearlySeries(spark, str(tmp_path)).writes(*job_args), writes_before_stop)
    )
    resumed = YearlySeries(spark, str(tmp_path))
    completed += resumed.writes(*job_args)

    assert completed == [
        ("history", 2022),
        ("current", 2022),
        ("history", 2023),
        ("current", 2023),
    ]
    assert list(resumed.writes(*job_args)) == []
    history_df = resumed.history.read().select("screen_year", "eps_0")
    assert_same_rows(history_df.collect(), [(2022, 4.5), (2023, 5.0)])
    assert resumed.current.read().select("screen_year").collect() == [(2023,)]


def test_refresh_updates_only_tickers_with_valid_payloads_and_is_idempotent(
    spark, destination
):
    market = sources(
        spark,
        build_company_rows("KEPT"),
        build_company_rows("TIED", quote_id=99),
        build_company_rows("STALE"),
        build_company_rows("NEW", current_price=None),
    )
    repriced_payload = build_payload("quote", quote("X", current_price=10.0))
    payloads = [
        response(1, "TIED", "quote", repriced_payload),
        response(2, "STALE", "quote", repriced_payload, FETCHED_AT - ONE_DAY),
        response(3, "NEW", "quote", repriced_payload, FETCHED_AT + ONE_DAY),
        response(4, "KEPT", "quote", ""),
    ]
    current_table = KeyedTable(spark, destination.path("current"), ["ticker"])
    current_table.replace(0, screen_results(market, CONFIG))
    requests_df = typed_lists(spark, ["KEPT,TIED,STALE,NEW"])
    store = SourceStore.create(destination.path("store"), market)
    job_args = (
        current_table,
        requests_df,
        store,
        table(spark, "landed_payloads", payloads),
        ScreenConfig(2023),
    )

    first_run = index_by_ticker(refresh_results(*job_args, destination))
    assert {ticker: (row.outcome, row.price) for ticker, row in first_run.items()} == {
        "KEPT": ("kept", 60.0),
        "TIED": ("refreshed", 10.0),
        "STALE": ("refreshed", 60.0),
        "NEW": ("inserted", 10.0),
    }
    assert (
        first_run["KEPT"].last_update == CONFIG.run_at != first_run["TIED"].last_update
    )
    rows_before_rerun = current_table.read().collect()
    refresh_results(*job_args, destination)
    assert_same_rows(current_table.read().collect(), rows_before_rerun)

    stale_response = response(
        5, "NEW", "quote", build_payload("quote", quote("X")), FETCHED_AT - 30 * ONE_DAY
    )
    stale_df = table(spark, "landed_payloads", [stale_response])
    refreshed_df = refresh_results(
        current_table, requests_df, store, stale_df, CONFIG, destination
    )
    assert index_by_ticker(refreshed_df.select("ticker", "outcome", "price"))["NEW"][
        1:
    ] == ("refreshed", 10.0)


def test_interrupted_load_completes_on_retry_and_is_idempotent(spark, destination):
    store = SourceStore.create(
        destination.folder, sources(spark, build_company_rows("A"))
    )
    actions_csv = (
        f"{ACTIONS_HEADER}\nA,1995-03-15,0.1,0\nA,2001-01-01,,0\nA,2001-01-01,,0"
    )
    payloads = [
        response(1, "A", "quote", build_payload("quote", quote("A"))),
        response(2, "A", "actions", actions_csv),
        response(3, "B", "quote", ""),
    ]
    payloads_df = table(spark, "landed_payloads", payloads)
    with pytest.raises(RuntimeError), store.loading(payloads_df):
        raise RuntimeError("simulated crash")
    assert store.load(payloads_df).tickers.collect() == [("A",)]
    assert store.load(payloads_df).tickers.isEmpty()
    assert (store.sources().quotes.count(), store.sources().actions.count()) == (2, 3)
    assert read_output(spark, destination, "quarantine").count() == 1


def test_load_does_not_shuffle_stored_history(spark, destination, shuffled_rows):
    fetch_times = [FETCHED_AT - timedelta(hours=hours) for hours in range(1000)]
    history = {
        "stock_quotes": [quote("A", quote_id) for quote_id in range(1000)],
        "statement_cells": [
            cell("A", "Total Revenue", 1.0, fetched_at=ts) for ts in fetch_times
        ],
    }
    store = SourceStore.create(destination.folder, sources(spark, history))
    payloads = [
        response(1, "A", "quote", build_payload("quote", quote("A"))),
        response(
            2, "A", "income", {"Total Revenue": {"2023-12-31": 1.0, "2022-12-31": 2.0}}
        ),
    ]
    shuffled_rows()
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        added = store.load(table(spark, "landed_payloads", payloads)).added
    assert shuffled_rows() < 100
    assert added.quotes.count() == 1
    assert [row.amount for row in added.statements.collect()] == [2.0]


def test_pruning_drops_superseded_rows_without_changing_facts(spark):
    past_fetches = list(
        enumerate(
            (FETCHED_AT - timedelta(days=days) for days in range(100, 200)), start=2
        )
    )
    history = {
        "stock_quotes": [quote("A", *fetch) for fetch in past_fetches],
        "screener_snapshots": [snapshot("A", *fetch) for fetch in past_fetches],
        "statement_cells": [
            *(
                cell("A", "Total Revenue", 1.0, period_end=ts.date())
                for _, ts in past_fetches
            ),
            cell("B", "Total Revenue", 1.0, period_end=date(2020, 12, 31)),
        ],
    }
    market = sources(
        spark,
        build_company_rows("A"),
        build_company_rows("B", lines={"Net Income": 1.0}),
        history,
    )
    requests_df = typed_lists(spark, ["A,B"]).repartition(1)
    assert [df.count() for df in prune_sources(requests_df, market)[:3]] == [2, 2, 8]
    assert index_by_ticker(
        materialize_requested_facts(requests_df, market)
    ) == index_by_ticker(build_facts(market))


def test_source_store_rejects_ids_that_could_collide(spark, destination):
    with pytest.raises(Exception, match="takes no quote_id"):
        SourceStore.create(
            destination.folder,
            sources(spark, build_company_rows("A", quote_id=1 << 62)),
        )


def test_currency_conversion_uses_latest_valid_rate_as_of_fetch_date(
    spark, destination
):
    rate_rows = [
        (1, "Erewhon", date(2020, 1, 1), 20.0, FETCHED_AT),
        (2, "Erewhon", FETCHED_AT.date(), 9.0, FETCHED_AT),
        (3, "Erewhon", FETCHED_AT.date(), 4.0, FETCHED_AT + ONE_DAY),
        (4, "Erewhon", FETCHED_AT.date(), 0.0, FETCHED_AT + 2 * ONE_DAY),
        (5, "Oz", FETCHED_AT.date() + ONE_DAY, 2.0, FETCHED_AT),
    ]
    columns = TABLE_SCHEMAS["exchange_rates"].names
    rates_df = table(
        spark, "exchange_rates", [dict(zip(columns, row)) for row in rate_rows]
    )
    market = sources(
        spark,
        build_company_rows("A"),
        build_company_rows("B", country="Oz"),
        build_company_rows("C", country="Home"),
    )
    job_args = (
        typed_lists(spark, ["A,B,C"]),
        market,
        rates_df,
        "Home",
        CONFIG,
        destination,
    )
    converted_df = run_screen_in_base_currency(*job_args)
    assert converted_df.columns[:58] == RESULT_SCHEMA.names
    assert_same_rows(
        converted_df.select(
            "ticker", "market_cap_bn", "revenue_m", "test_points", "price"
        ).collect(),
        [
            ("A", 12.5, 400.0, 8, 60.0),
            ("B", None, None, 8, 60.0),
            ("C", 50.0, 8000.0, 10, 60.0),
        ],
    )


def test_audit_writes_failed_rows_with_reasons(spark, destination):
    conflicting_quote = quote("A", 2, country=None, current_price=0.0)
    report_df = audit(
        sources(
            spark,
            build_company_rows("A"),
            {"stock_quotes": [conflicting_quote, conflicting_quote]},
        ),
        destination,
    )
    assert report_df.where("source = 'stock_quotes'").first()[1:] == (
        "A",
        3,
        1,
        2,
        1,
        1,
    )
    failed_df = read_output(spark, destination, "flawed_stock_quotes")
    assert_same_rows(
        failed_df.select("quote_id", "copies", "reasons").collect(),
        [(1, 1, "conflicting"), (2, 2, "conflicting,incomplete,invalid")],
    )


class TestCompaction:
    COLUMNS = "ticker string, screen_year int, last_update timestamp_ntz, request_id int, pe double"
    ROWS = (
        ("A", 2023, FETCHED_AT + ONE_DAY, 2, None),
        ("A", 2022, FETCHED_AT, 4, 3.0),
        ("A", 2022, FETCHED_AT, 4, 3.0),
        ("A", 2023, FETCHED_AT + ONE_DAY, 1, 1.0),
        ("A", 2023, FETCHED_AT, 3, -0.0),
    )

    @pytest.fixture
    def tables(self, spark, destination):
        return [
            BatchTable(spark, destination.path(name)) for name in ("current", "archive")
        ]

    def test_splits_rows_into_current_and_archive_idempotently(self, spark, tables):
        for _ in range(2):
            compaction.compact_history(
                create_local_dataframe(spark, self.COLUMNS, self.ROWS), *tables
            )
            assert_same_rows(tables[0].read().collect(), self.ROWS[:2])
            assert_same_rows(tables[1].read().collect(), self.ROWS[2:])

    def test_nothing_is_published_if_staging_loses_a_row(
        self, spark, tables, monkeypatch
    ):
        monkeypatch.setattr(
            compaction, "materialize", lambda df, _: df.where("request_id > 1")
        )
        with pytest.raises(RuntimeError, match="nothing was published"):
            compaction.compact_history(
                create_local_dataframe(spark, self.COLUMNS, self.ROWS), *tables
            )
        assert not any(output_table.batches() for output_table in tables)


def test_merge_cells_is_idempotent(spark, tmp_path):
    def merge(*cells):
        merged_df = merge_cells(
            keyed_table, table(spark, "statement_cells", list(cells))
        )
        return {row.line_item: (row.amount, row.outcome) for row in merged_df.collect()}

    keyed_table = KeyedTable(spark, str(tmp_path), CELL_KEY)
    merge(
        *(
            cell("A", line_item, 1.0)
            for line_item in ("emptied", "replayed", "refetched")
        )
    )
    updates = [
        cell("A", "emptied", None, fetched_at=FETCHED_AT + ONE_DAY),
        cell("A", "replayed", 9.0, fetched_at=FETCHED_AT - ONE_DAY),
        cell("A", "refetched", 1.0, fetched_at=FETCHED_AT + ONE_DAY),
        cell("A", "new", None),
    ]
    expected = {
        "emptied": (None, "updated"),
        "replayed": (1.0, "unchanged"),
        "refetched": (1.0, "unchanged"),
        "new": (None, "inserted"),
    }
    assert merge(*updates) == expected
    assert merge(*updates) == {
        line_item: (amount, "unchanged") for line_item, (amount, _) in expected.items()
    }


def test_replace_histories_preserves_later_actions_and_is_idempotent(spark, tmp_path):
    today = FETCHED_AT.date()
    tomorrow = FETCHED_AT.date() + ONE_DAY
    past_date = date(2001, 1, 1)
    keyed_table = KeyedTable(spark, str(tmp_path), ACTION_KEY)
    existing_actions = [
        action("A", past_date, None),
        action("A", today, 1.0),
        action("A", tomorrow, 1.0),
    ]
    keyed_table.replace(0, table(spark, "corporate_actions", existing_actions))
    payloads = [
        response(
            1, "A", "actions", f"{ACTIONS_HEADER}\nA,2001-01-01,,0\nA,2002-01-01,2,0"
        ),
        response(2, "B", "actions", ACTIONS_HEADER),
    ]
    payloads_df = table(spark, "landed_payloads", payloads)
    for counts in [(2, 1, 1), (3, 0, 0)]:
        expected = [("A", *counts, tomorrow), ("B", 0, 0, 0, None)]
        assert_same_rows(
            replace_histories(keyed_table, payloads_df).collect(), expected
        )


def test_backfill_rerun_overwrites_only_the_given_cutoff(spark, tmp_path):
    april, july = date(2024, 4, 1), date(2024, 7, 1)
    rows_at_cutoff = {
        "stock_quotes": [quote("A", 2, datetime(2024, 4, 1), current_price=70.0)]
    }
    path = str(tmp_path / "quarters")
    initial_df = backfill(
        sources(spark, build_company_rows("A"), rows_at_cutoff),
        [april, july],
        CONFIG,
        path,
    )
    assert dict(initial_df.select("as_of", "price").collect()) == {
        april: 60.0,
        july: 70.0,
    }
    rerun_df = backfill(
        sources(spark, build_company_rows("A", current_price=5.0)), [july], CONFIG, path
    )
    assert_same_rows(
        rerun_df.select("as_of", "price").collect(), [(april, 60.0), (july, 5.0)]
    )
    empty_rerun_df = backfill(sources(spark), [july], CONFIG, path)
    assert empty_rerun_df.select("as_of", "price").collect() == [(april, 60.0)]
