"""Micro-batch tests for the streaming jobs: late data, duplicate delivery and crash recovery."""

from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import FETCHED_AT, build_payload, quote, response, snapshot, table
from tests.compare import assert_same_rows
from valuescreen import ScreenConfig
from valuescreen.schemas import TABLE_SCHEMAS
from valuescreen.session import create_local_dataframe
from valuescreen.sinks.batch_table import KeyedTable
from valuescreen.streaming.payloads import FetchSessionsJob, LiveScreenJob
from valuescreen.streaming.quotes import (
    DailyBarsJob,
    QuoteSnapshotJoinJob,
    QuoteArchiveJob,
)
from valuescreen.streaming.signals import EntryAlertsJob, PeCrossingsJob


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path / "job")


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that appends rows to a job's inputs and runs it from its checkpoint."""

    def append_and_run(job, **rows_by_table):
        streams = []
        for name, rows in rows_by_table.items():
            input_path = str(tmp_path / name)
            table(spark, name, rows).coalesce(1).write.mode("append").parquet(
                input_path
            )
            streams.append(
                spark.readStream.schema(TABLE_SCHEMAS[name]).parquet(input_path)
            )
        job.catch_up(*streams)
        return job.read()

    return append_and_run


@pytest.fixture
def crash_after_next_upsert(monkeypatch):
    """Return a helper that injects a failure between the next upsert and its checkpoint commit."""
    original_upsert = KeyedTable.upsert

    def upsert_and_crash(self, *args, **kwargs):
        monkeypatch.undo()
        original_upsert(self, *args, **kwargs)
        raise RuntimeError("simulated crash")

    return lambda: monkeypatch.setattr(KeyedTable, "upsert", upsert_and_crash)


def make_quote_at_minute(minute: int, price: float, **overrides) -> dict:
    return quote(
        "A",
        minute,
        FETCHED_AT + timedelta(minutes=minute),
        current_price=price,
        **overrides,
    )


def test_archive_deduplicates_quotes_and_partitions_by_month(
    spark, folder, deliver, tmp_path
):
    job = QuoteArchiveJob(spark, folder)
    first_batch = [
        make_quote_at_minute(1, 60.0),
        make_quote_at_minute(2, None, country=None),
    ]
    deliver(job, stock_quotes=first_batch)
    stored_df = deliver(
        job, stock_quotes=[*first_batch, make_quote_at_minute(-1, 60.0)]
    )
    assert_same_rows(
        stored_df.select("quote_id", "stored_in", "reasons").collect(),
        [
            (1, "archive", None),
            (-1, "archive", None),
            (2, "rejects", "country,current_price"),
        ],
    )
    partitions = {
        path.name for path in (tmp_path / "job/quotes/stored_in=archive").iterdir()
    }
    assert partitions == {"month=2024-02-01", "month=2024-03-01"}


def test_daily_bars_recover_from_crash_between_write_and_checkpoint(
    spark, folder, deliver, crash_after_next_upsert
):
    job = DailyBarsJob(spark, folder)
    crash_after_next_upsert()
    with pytest.raises(StreamingQueryException, match="simulated crash"):
        deliver(
            job,
            stock_quotes=[make_quote_at_minute(5, 10.0), make_quote_at_minute(6, 12.0)],
        )
    bars_df = deliver(
        job, stock_quotes=[make_quote_at_minute(5, 10.0), make_quote_at_minute(1, 11.0)]
    )
    assert bars_df.collect() == [("A", FETCHED_AT.date(), 11.0, 12.0, 10.0, 12.0, 3)]


def test_entry_alert_is_replaced_only_by_earlier_qualifying_quote(
    spark, folder, deliver
):
    job = EntryAlertsJob(spark, folder)
    for entry_price in (50.0, 99.0):
        results_df = create_local_dataframe(
            spark, "ticker string, max_entry_price double", [("A", entry_price)]
        )
        job.fix_entry_prices(results_df)
    for ticks, expected_quote_id in [
        ([(5, 50.0)], 5),
        ([(7, 1.0), (1, 50.01)], 5),
        ([(3, 40.0)], 3),
    ]:
        alerts_df = deliver(
            job, stock_quotes=[make_quote_at_minute(*tick) for tick in ticks]
        )
        assert alerts_df.select("quote_id", "max_entry_price").collect() == [
            (expected_quote_id, 50.0)
        ]


def test_late_quote_updates_pe_crossings(spark, folder, deliver):
    job = PeCrossingsJob(spark, folder)
    high_price, low_price = 100.0, 50.0
    prices = {0: low_price, 1: high_price, 2: high_price, 9: low_price, 10: high_price}
    crossings_df = deliver(
        job, stock_quotes=[make_quote_at_minute(*tick) for tick in prices.items()]
    )
    assert dict(crossings_df.select("quote_id", "passes").collect()) == {
        1: False,
        9: True,
        10: False,
    }
    crossings_df = deliver(job, stock_quotes=[make_quote_at_minute(5, low_price)])
    assert dict(crossings_df.select("quote_id", "passes").collect()) == {
        1: False,
        5: True,
        10: False,
    }


def test_late_quote_does_not_shuffle_full_history(
    spark, folder, deliver, shuffled_rows
):
    job = PeCrossingsJob(spark, folder)
    history = [
        quote(f"T{n % 500}", n, FETCHED_AT + timedelta(days=n // 500))
        for n in range(10_000)
    ]
    deliver(job, stock_quotes=history)
    shuffled_rows()
    late_quote = quote(
        "T7", -1, FETCHED_AT + timedelta(days=9, hours=1), current_price=100.0
    )
    crossings_df = deliver(job, stock_quotes=[late_quote])
    assert shuffled_rows() < 100
    assert dict(crossings_df.select("quote_id", "passes").collect()) == {
        -1: False,
        5007: True,
    }


def test_pe_ratio_log_is_compacted(spark, folder, deliver):
    job = PeCrossingsJob(spark, folder)
    job.compact_after = 1
    deliver(
        job, stock_quotes=[make_quote_at_minute(0, 50.0), make_quote_at_minute(2, 50.0)]
    )
    crossings_df = deliver(
        job,
        stock_quotes=[make_quote_at_minute(0, 50.0), make_quote_at_minute(1, 100.0)],
    )
    assert (job.ratios.pieces(), job.ratios.read().count()) == (1, 3)
    assert dict(crossings_df.select("quote_id", "passes").collect()) == {
        1: False,
        2: True,
    }


def test_late_payload_shuffles_only_adjacent_sessions(
    spark, folder, deliver, shuffled_rows
):
    job = FetchSessionsJob(spark, folder)
    hourly_payloads = [
        response(n, "A", "income", {}, FETCHED_AT + timedelta(hours=n))
        for n in range(3000)
    ]
    deliver(job, landed_payloads=hourly_payloads)
    shuffled_rows()
    late_response = response(-1, "A", "income", {}, FETCHED_AT + timedelta(hours=7.5))
    sessions_df = deliver(job, landed_payloads=[late_response])
    assert shuffled_rows() < 100
    assert sessions_df.count() == 2999


def test_quote_snapshot_join_matches_late_rows_from_either_side(spark, folder, deliver):
    job = QuoteSnapshotJoinJob(spark, folder)
    lags_micros = [-1, 0, 300_000_000, 300_000_001]
    quote_row = make_quote_at_minute(2, 60.0)
    snapshots = [
        snapshot("A", lag, quote_row["fetched_at"] + timedelta(0, 0, lag))
        for lag in lags_micros
    ]
    assert deliver(job, stock_quotes=[], screener_snapshots=snapshots[:2]).isEmpty()
    joined_df = deliver(
        job, stock_quotes=[quote_row, quote_row], screener_snapshots=snapshots
    )
    assert sorted(row.lag_micros for row in joined_df.collect()) == [0, 300_000_000]


def test_late_payload_merges_sessions_after_crash_recovery(
    spark, folder, deliver, crash_after_next_upsert
):
    def make_response(minute: int, feed: str) -> dict:
        return response(minute, "A", feed, {}, FETCHED_AT + timedelta(minutes=minute))

    job = FetchSessionsJob(spark, folder)
    assert (
        deliver(
            job,
            landed_payloads=[make_response(0, "income"), make_response(60, "balance")],
        ).count()
        == 2
    )
    crash_after_next_upsert()
    with pytest.raises(StreamingQueryException, match="simulated crash"):
        deliver(job, landed_payloads=[make_response(30, "quote")])
    merged_df = deliver(job, landed_payloads=[])
    assert merged_df.collect() == [
        ("A", FETCHED_AT, FETCHED_AT + timedelta(hours=1), 3, 2, False)
    ]


def test_live_screen_waits_for_required_feeds_and_ignores_stale_payloads(
    spark, folder, deliver
):
    job = LiveScreenJob(spark, folder, ScreenConfig(2023))
    # The malformed response is synthetic test data.
    malformed_response = response(
        1, "A", "quote", "<html>", FETCHED_AT + timedelta(days=1)
    )
    first_batch = [
        malformed_response,
        response(2, "A", "quote", build_payload("quote", quote("A"))),
        response(3, "A", "snapshot", build_payload("snapshot", snapshot("A"))),
    ]
    assert deliver(job, landed_payloads=first_batch).isEmpty()
    stale_payload = build_payload("quote", quote("A", current_price=1.0))
    second_batch = [
        malformed_response,
        response(4, "A", "earnings", {"annualEarnings": []}),
        response(5, "A", "quote", stale_payload, FETCHED_AT - timedelta(days=1)),
    ]
    assert deliver(job, landed_payloads=second_batch).select(
        "ticker", "price"
    ).collect() == [("A", 60.0)]
    assert job.quarantine.read().select("payload", "reason").collect() == [
        ("<html>", "malformed")
    ]
