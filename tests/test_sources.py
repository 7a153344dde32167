"""Tests for ingesting raw payloads and landed files. All malformed input is synthetic."""

from datetime import date

import pytest

from tests.builders import (
    build_payload,
    index_by_ticker,
    build_company_rows,
    quote,
    response,
    sources,
    table,
)
from tests.compare import assert_same_rows
from valuescreen.plans.delivery import Destination
from valuescreen.plans.ingest import ingest
from valuescreen.session import create_local_dataframe, overridden
from valuescreen.sources.files import FILE_FORMATS, load_files, write_files
from valuescreen.sources.payloads import ACTIONS_HEADER, validate_payloads
from valuescreen.sources.tables import read_table

VALID_QUOTE = build_payload("quote", quote("A"))


def test_validate_payloads_reports_first_failure_reason(spark):
    mistyped_quote = VALID_QUOTE | {
        "shortName": 7,
        "country": None,
        "currentPrice": "60",
    }
    cases = [
        ("quote", VALID_QUOTE | {"marketCap": "big"}, None, None),
        ("Quote", None, "unknown_feed", None),
        ("actions", " \t\r\n", "empty", None),
        ("quote", "<html>busy</html>", "malformed", None),
        ("quote", mistyped_quote, "missing_field", "shortName,country,currentPrice"),
        (
            "snapshot",
            {"eps past 5y": "1%", "LT Debt/Eq": ""},
            "missing_field",
            "EPS past 5Y",
        ),
        ("earnings", {"annualEarnings": []}, None, None),
        ("earnings", {"annualEarnings": {}}, "missing_field", "annualEarnings"),
        ("income", {}, None, None),
        ("income", {"Total Revenue": {}, "Note": None}, "malformed", None),
        ("actions", ACTIONS_HEADER, None, None),
        ("actions", f"{ACTIONS_HEADER},Extra\n", "malformed", None),
    ]
    payloads = [
        response(payload_id, "A", *case[:2]) for payload_id, case in enumerate(cases)
    ]
    validated_df = validate_payloads(table(spark, "landed_payloads", payloads)).orderBy(
        "payload_id"
    )
    assert validated_df.select("reason", "missing_keys").collect() == [
        case[2:] for case in cases
    ]


def test_ingest_splits_actions_into_parsed_bad_and_quarantined_records(spark, tmp_path):
    lines = [ACTIONS_HEADER, "X,2004-01-01 00:00:00+08:00,0.1,n/a"]
    lines += ["", "X,soon,1,0", "X,2004-01-01"]
    valid_response = response(1, "A", "actions", "\r\n".join(lines))
    payloads = [
        valid_response,
        valid_response,
        response(2, "A", "actions", "oops"),
        response(3, "A", "quote", "oops"),
    ]
    destination = Destination(str(tmp_path))

    parsed_df = ingest(
        table(spark, "landed_payloads", payloads), "actions", destination
    )

    assert parsed_df.collect() == [(1, 2, "A", date(2004, 1, 1), 0.1, None)]
    bad_records_df = spark.read.parquet(destination.path("bad_records"))
    assert sorted(row.reason for row in bad_records_df.collect()) == [
        "field_count",
        "no_date",
    ]
    quarantine_df = spark.read.parquet(destination.path("quarantine"))
    assert quarantine_df.select("payload_id", "payload").collect() == [(2, "oops")]


def test_ingest_rerun_appends_only_new_payloads(spark, tmp_path):
    first_batch = [
        response(1, "A", "quote", VALID_QUOTE),
        response(2, "A", "quote", "oops"),
    ]
    destination = Destination(str(tmp_path))
    for payloads in (
        first_batch,
        first_batch,
        [*first_batch, response(3, "B", "quote", VALID_QUOTE)],
    ):
        parsed_df = ingest(
            table(spark, "landed_payloads", payloads), "quotes", destination
        )
    assert sorted(row.payload_id for row in parsed_df.collect()) == [1, 3]
    assert spark.read.parquet(str(tmp_path / "quarantine")).count() == 1


def test_ingest_routes_undated_cells_to_bad_records(spark, tmp_path):
    income_statement = {"Total Revenue": {"2023-12-31": "n/a", "TTM": 5}}
    payloads_df = table(
        spark, "landed_payloads", [response(1, "A", "income", income_statement)]
    )
    parsed_df = ingest(payloads_df, "statements", Destination(str(tmp_path)))
    assert parsed_df.select("period_end", "amount").collect() == [
        (date(2023, 12, 31), None)
    ]
    assert "TTM" in spark.read.parquet(str(tmp_path / "bad_records")).first().record


@pytest.mark.parametrize("name", FILE_FORMATS)
def test_file_round_trip_preserves_values(spark, market, tmp_path, name):
    source_df = read_table(spark, market, name)
    path = str(tmp_path / name)
    write_files(source_df.repartition(3), name, path)
    loaded = load_files(spark, name, path)
    assert loaded.unreadable.isEmpty()
    assert sorted(map(repr, loaded.records.collect())) == sorted(
        map(repr, source_df.collect())
    )


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    values = [
        "",
        " ",
        '"',
        '""',
        "a,b",
        "a\r\nb",
        "\r",
        "\\",
        '\\"',
        "null",
        "#a",
        "\ufeffa",
        "\0",
    ]
    values += ["\n", "␛", "␛n", "␛\n␛e"]
    schema = "ticker string, action_date date, dividend double, split_ratio double"
    rows = [(value, date(2020, 1, 1), None, 0.1 + 0.2) for value in values]
    write_files(
        create_local_dataframe(spark, schema, rows),
        "corporate_actions",
        str(tmp_path / "csv"),
    )
    loaded = load_files(spark, "corporate_actions", str(tmp_path / "csv"))
    assert_same_rows(loaded.records.collect(), rows)


@pytest.mark.parametrize(
    ("name", "lines"),
    [
        (
            "corporate_actions",
            [
                "ticker,action_date,dividend,split_ratio",
                "007,2020-01-01,1,",
                "A,2020-01-01,1,two",
                ",2020-01-01,1,0",
            ],
        ),
        (
            "annual_earnings",
            [
                '{"ticker": "007", "fetched_at": "2020-01-01T00:00:00"}',
                '{"ticker": "A", "fetch',
                '{"fetched_at": "2020-01-01T00:00:00"}',
            ],
        ),
    ],
)
@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_load_files_separates_bad_records(spark, tmp_path, name, lines, line_end):
    (tmp_path / "landed.txt").write_bytes((line_end.join(lines) + line_end).encode())
    loaded = load_files(spark, name, str(tmp_path))
    assert [row.ticker for row in loaded.records.collect()] == ["007"]
    bad_records = {row.reason: row for row in loaded.unreadable.collect()}
    assert set(bad_records) == {"malformed", "missing ticker"}
    assert bad_records["malformed"].record.strip() == lines[-2]
    assert bad_records["malformed"].file.endswith("landed.txt")


def test_unclosed_quote_rejects_only_one_line_in_multi_partition_csv_read(
    spark, tmp_path
):
    lines = [f"T{i},2020-01-01,1,0" for i in range(1000)]
    lines.insert(1, '"A,2020-01-01,1,0')
    (tmp_path / "a.csv").write_text(
        "\n".join(["ticker,action_date,dividend,split_ratio", *lines])
    )
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        loaded = load_files(spark, "corporate_actions", str(tmp_path))
    assert loaded.records.count() == 1000 and len(loaded.records.inputFiles()) >= 4
    assert [row.record for row in loaded.unreadable.collect()] == [lines[1]]


def test_load_files_rejects_reordered_csv_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "ticker,action_date,split_ratio,dividend\nA,2020-01-01,0,0.5\n"
    )
    with pytest.raises(Exception, match="header does not conform"):
        load_files(spark, "corporate_actions", str(tmp_path))


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_ticker_filter_is_independent_of_broadcast_threshold(spark, broadcast_limit):
    market = sources(
        spark, build_company_rows("A"), build_company_rows("B"), build_company_rows("C")
    )
    tickers_df = create_local_dataframe(spark, "ticker string", [("A",), ("B",)])
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        assert set(index_by_ticker(market.narrowed_to(tickers_df).quotes)) == {"A", "B"}
