"""Tests for the CLI commands, run in-process against the test Spark session."""

from datetime import date

import pytest

from tests.awkward_market import write_tables
from tests.builders import build_payload, build_company_rows, quote, response
from tests.compare import assert_matches_sql, assert_same_rows
from valuescreen import ScreenConfig, SqlTable, read_history, read_table
from valuescreen.cli import main
from valuescreen.queries.sql import load_sql
from valuescreen.sinks.batch_table import BatchTable
from valuescreen.sources.files import FILE_FORMATS, write_files
from valuescreen.streaming.payloads import LiveScreenJob

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def folders(tmp_path) -> list[str]:
    return [
        "--data",
        write_tables(tmp_path, build_company_rows("GOOD")),
        "--output",
        str(tmp_path / "out"),
    ]


def test_screen_tables_writes_jdbc_table_and_history(spark, folders, tmp_path, capsys):
    dashboard = SqlTable.embedded(spark, "myResults")
    jdbc_args = ["--jdbc-url", dashboard.url, "--table", dashboard.name]
    assert (
        main(
            [
                "screen-tables",
                *folders,
                *jdbc_args,
                "--tickers= GOOD,NOPE",
                "--year=2023",
            ]
        )
        == 0
    )
    assert "1 tickers scored, 1 rejected" in capsys.readouterr().out
    assert dashboard.read(spark).select("ticker", "test_points").collect() == [
        ("GOOD", 10)
    ]

    main(["show-history", str(tmp_path / "out/history")])
    stdout = capsys.readouterr().out
    assert "Margin of Safety" in stdout and "136.36" in stdout


def test_screen_daily_reads_store_and_writes_labeled_history(
    spark, folders, tmp_path, capsys
):
    quote_update = response(
        1, "GOOD", "quote", build_payload("quote", quote("GOOD", current_price=12.34))
    )
    write_tables(
        tmp_path, build_company_rows("GOOD") | {"landed_payloads": [quote_update]}
    )
    store_args = ["--store", str(tmp_path / "store")]
    main(["create-store", *folders[:2], *store_args])
    main(["load-store", *folders[:2], *store_args])
    main(
        [
            "screen-daily",
            *folders,
            *store_args,
            "--tickers=GOOD",
            "--year=2023",
            "--labeled",
        ]
    )
    assert spark.read.parquet(str(tmp_path / "out/history")).first()["TestPoints"] == 10
    main(["show-history", str(tmp_path / "out/history")])
    stdout = capsys.readouterr().out
    assert "12.34" in stdout and "NULL" not in stdout


def test_audit_convert_and_compact(spark, folders, tmp_path):
    main(["audit-sources", *folders])
    assert spark.read.parquet(str(tmp_path / "out/audit")).count() == 5
    main(
        [
            "screen-converted",
            *folders,
            "--tickers=GOOD",
            "--year=2023",
            "--base=Erewhon",
        ]
    )
    converted_df = spark.read.parquet(str(tmp_path / "out/converted_history"))
    served_df = converted_df.selectExpr(
        "*", "2023 AS screen_year", "explode(array(1, 2)) AS request_id"
    )
    served_df.write.parquet(str(tmp_path / "served"))
    main(["compact-requests", str(tmp_path / "served"), *folders[2:]])
    current_df = BatchTable(spark, str(tmp_path / "out/current")).read()
    assert current_df.select("request_id", "quote_rate").collect() == [(2, 1.0)]


def test_fail_on_reject_returns_nonzero_exit_code(folders, capsys):
    command = [
        "screen-tables",
        *folders,
        "--tickers=NOPE",
        "--year=2023",
        "--fail-on-reject",
    ]
    assert main(command) == 1
    assert "NOPE (no_quote,no_snapshot)" in capsys.readouterr().err


def test_screen_files_matches_screen_tables(spark, market, tmp_path):
    for name in FILE_FORMATS:
        write_files(read_table(spark, market, name), name, str(tmp_path / name))
    # The truncated record is synthetic test data.
    (tmp_path / "stock_quotes/cut-off.json").write_text('{"quote_id": 1, "tick')
    main(
        [
            "screen-files",
            f"--data={tmp_path}",
            f"--output={tmp_path}/out",
            "--year=2023",
        ]
    )
    history_df = read_history(spark, f"{tmp_path}/out/history")
    assert_matches_sql(history_df, load_sql("screen_market"), market)
    unreadable_df = spark.read.parquet(f"{tmp_path}/out/unreadable_records")
    assert unreadable_df.select("source", "reason").collect() == [
        ("stock_quotes", "malformed")
    ]


def test_streaming_and_batch_payload_screens_match(spark, market, tmp_path):
    payloads_df = read_table(spark, market, "landed_payloads")
    payloads_df.write.parquet(str(tmp_path / "landed_payloads.parquet"))
    for command in ("screen-payloads", "screen-live"):
        main(
            [
                command,
                f"--data={tmp_path}",
                f"--output={tmp_path}/{command}",
                "--year=2022",
            ]
        )
    batch_df = read_history(spark, f"{tmp_path}/screen-payloads/history")
    live_df = LiveScreenJob(spark, f"{tmp_path}/screen-live", ScreenConfig(2022)).read()
    assert not batch_df.isEmpty()
    assert_same_rows(
        live_df.drop("last_update").collect(), batch_df.drop("last_update").collect()
    )


def test_ingest_table_matches_reference_sql(spark, market, tmp_path):
    main(["ingest-table", "snapshots", f"--data={market}", f"--output={tmp_path}"])
    ingested_df = spark.read.parquet(f"{tmp_path}/snapshots")
    assert_matches_sql(ingested_df, load_sql("ingest_snapshots"), market)


def test_import_history_reads_labeled_batch(spark, tmp_path):
    spark.sql("SELECT 'A' AS Ticker, 7L AS TestPoints").write.parquet(f"{tmp_path}/old")
    main(["import-history", f"{tmp_path}/old", f"--output={tmp_path}/new"])
    imported_df = read_history(spark, f"{tmp_path}/new")
    assert imported_df.select("ticker", "test_points", "price").collect() == [
        ("A", 7, None)
    ]


def test_backfill_quarters_over_date_range(spark, folders, tmp_path):
    main(["backfill-quarters", *folders, "--first=2024-01-01", "--last=2024-06-30"])
    backfilled_df = spark.read.parquet(str(tmp_path / "out")).select(
        "as_of", "screen_year"
    )
    assert backfilled_df.collect() == [(date(2024, 4, 1), 2023)]


def test_list_and_run_a_query(spark, folders, tmp_path, capsys):
    main(["list-queries"])
    assert "dividend_record" in capsys.readouterr().out
    main(["run-query", "dividend_record", *folders])
    assert spark.read.parquet(str(tmp_path / "out")).collect() == [
        ("GOOD", 1995, None, 1995)
    ]
