"""Value screening of listed companies on Spark."""

import argparse
import inspect
import os
import sys
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from valuescreen.config import ScreenConfig
from valuescreen.functions.times import quarter_starts
from valuescreen.plans.audit import audit
from valuescreen.plans.backfill import backfill
from valuescreen.plans.compaction import compact_history
from valuescreen.plans.currency import run_screen_in_base_currency
from valuescreen.plans.delivery import Destination, RejectedTickersError
from valuescreen.plans.ingest import INGEST_SPECS, ingest
from valuescreen.plans.market import load_and_screen, run_screen, run_screen_from_files
from valuescreen.plans.payloads import run_screen_from_payloads
from valuescreen.plans.store import SourceStore
from valuescreen.queries.catalog import discover_queries
from valuescreen.schemas import TABLE_SCHEMAS
from valuescreen.screen.assessment import Screening
from valuescreen.session import build_session
from valuescreen.sinks.batch_table import BatchTable
from valuescreen.sinks.history import (
    consolidate_history,
    preview_history,
    to_display_labels,
)
from valuescreen.sinks.sql_table import SqlTable
from valuescreen.sources.files import FILE_FORMATS
from valuescreen.sources.requests import typed_lists
from valuescreen.sources.tables import Sources, read_table
from valuescreen.streaming.payloads import LiveScreenJob

# Credentials come from the environment, where other users of the machine cannot list them.
CREDENTIAL_ENV_VARS = {
    "user": "VALUESCREEN_DB_USER",
    "password": "VALUESCREEN_DB_PASSWORD",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    arguments = _build_parser().parse_args(argv)
    try:
        arguments.command(arguments)
    except RejectedTickersError as error:
        print(error, file=sys.stderr)
        return 1
    return 0


def screen_tables(arguments: argparse.Namespace) -> None:
    """Screen a list of tickers, or all requested ones, from the stored tables."""
    requests = _load_requests(arguments)
    sources = Sources.read(_get_spark(), arguments.data)
    _print_summary(
        run_screen(
            requests, sources, _build_config(arguments), _build_destination(arguments)
        )
    )


def screen_converted(arguments: argparse.Namespace) -> None:
    """Screen with market value, revenue and pretax income in one country's currency."""
    requests = _load_requests(arguments)
    sources = Sources.read(_get_spark(), arguments.data)
    rates = read_table(_get_spark(), arguments.data, "exchange_rates")
    config = ScreenConfig(arguments.year)
    destination = Destination(arguments.output)
    run_screen_in_base_currency(
        requests, sources, rates, arguments.base, config, destination
    )


def create_store(arguments: argparse.Namespace) -> None:
    """Copy the five sources to a new store, to which landed responses can then be added."""
    SourceStore.create(arguments.store, Sources.read(_get_spark(), arguments.data))


def load_store(arguments: argparse.Namespace) -> None:
    """Add the landed responses that a store has not seen yet to its sources."""
    landed = read_table(_get_spark(), arguments.data, "landed_payloads")
    SourceStore(_get_spark(), arguments.store).load(landed)


def screen_daily(arguments: argparse.Namespace) -> None:
    """Add new landed responses to a store, then screen from all that it holds."""
    store = SourceStore(_get_spark(), arguments.store)
    landed = read_table(_get_spark(), arguments.data, "landed_payloads")
    config = _build_config(arguments)
    destination = _build_destination(arguments)
    _print_summary(
        load_and_screen(store, landed, _load_requests(arguments), config, destination)
    )


def audit_sources(arguments: argparse.Namespace) -> None:
    """Find the repeated, conflicting, incomplete and invalid rows of the five sources."""
    audit(Sources.read(_get_spark(), arguments.data), Destination(arguments.output))


def screen_payloads(arguments: argparse.Namespace) -> None:
    """Screen every ticker that has landed responses, from those responses alone."""
    landed = read_table(_get_spark(), arguments.data, "landed_payloads")
    _print_summary(
        run_screen_from_payloads(
            landed, _build_config(arguments), _build_destination(arguments)
        )
    )


def screen_files(arguments: argparse.Namespace) -> None:
    """Screen from JSON and CSV files, in one subfolder per table."""
    folders = {name: f"{arguments.data}/{name}" for name in FILE_FORMATS}
    config = _build_config(arguments)
    destination = _build_destination(arguments)
    _print_summary(run_screen_from_files(_get_spark(), folders, config, destination))


def screen_live(arguments: argparse.Namespace) -> None:
    """Keep the screen current as files of responses arrive in the landing table's folder."""
    spark = _get_spark()
    reader = spark.readStream.schema(TABLE_SCHEMAS["landed_payloads"])
    landed = reader.parquet(f"{arguments.data}/landed_payloads.parquet")
    job = LiveScreenJob(spark, arguments.output, ScreenConfig(arguments.year))
    if arguments.every is None:
        job.catch_up(landed)
    else:
        job.start(landed, processingTime=arguments.every).awaitTermination()


def ingest_table(arguments: argparse.Namespace) -> None:
    """Load landed responses into a typed table."""
    landed = read_table(_get_spark(), arguments.data, "landed_payloads")
    ingest(landed, arguments.table, Destination(arguments.output))


def backfill_quarters(arguments: argparse.Namespace) -> None:
    """Screen at the start of each quarter of a period, from what was known then."""
    cutoffs = quarter_starts(arguments.first, arguments.last)
    sources = Sources.read(_get_spark(), arguments.data)
    backfill(sources, cutoffs, ScreenConfig(arguments.last.year), arguments.output)


def show_history(arguments: argparse.Namespace) -> None:
    """Print the first rows of a history."""
    first_rows = preview_history(_get_spark(), arguments.path, arguments.rows)
    to_display_labels(first_rows).show(arguments.rows)


def import_history(arguments: argparse.Namespace) -> None:
    """Rewrite old result batches, whatever their schemas, as one new history."""
    consolidate_history(_get_spark(), arguments.batches, arguments.output)


def compact_requests(arguments: argparse.Namespace) -> None:
    """Split a history of served requests into current results and an archive."""
    spark = _get_spark()
    outputs = Destination(arguments.output)
    current, archive = (
        BatchTable(spark, outputs.path(name)) for name in ("current", "archive")
    )
    compact_history(spark.read.parquet(arguments.path), current, archive)


def run_query(arguments: argparse.Namespace) -> None:
    """Run a ready-made query, and print its first rows or store them all as Parquet."""
    result = discover_queries()[arguments.name](_get_spark(), arguments.data)
    if arguments.output is None:
        result.show(truncate=False)
    else:
        result.write.parquet(arguments.output)


def list_queries(_: argparse.Namespace) -> None:
    """Print the name and purpose of every ready-made query."""
    for name, query in discover_queries().items():
        print(f"{name:30}{inspect.getdoc(query).splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="valuescreen", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    folders = ("--data", "--output")
    meanings = {
        "--data": "folder of the input tables",
        "--output": "folder to write to",
        "--store": "folder of the growing sources",
    }

    def add(command, *required_folders: str) -> argparse.ArgumentParser:
        name = command.__name__.replace("_", "-")
        options = commands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        options.set_defaults(command=command)
        for flag in required_folders:
            options.add_argument(flag, required=True, help=meanings[flag])
        return options

    _add_ticker_arguments(_add_run_arguments(add(screen_tables, *folders)))
    _add_ticker_arguments(_add_run_arguments(add(screen_daily, *folders, "--store")))
    _add_run_arguments(add(screen_payloads, *folders))
    _add_run_arguments(add(screen_files, *folders))

    options = _add_ticker_arguments(add(screen_converted, *folders))
    options.add_argument(
        "--year", type=int, required=True, help="newest fiscal year to use"
    )
    options.add_argument(
        "--base", required=True, help="country whose currency the rates are for"
    )

    options = add(screen_live, *folders)
    options.add_argument(
        "--year", type=int, required=True, help="newest fiscal year to use"
    )
    options.add_argument(
        "--every", help="like '1 minute'; by default catch up and stop"
    )

    add(create_store, "--data", "--store")
    add(load_store, "--data", "--store")
    add(audit_sources, *folders)
    add(ingest_table, *folders).add_argument("table", choices=list(INGEST_SPECS))

    options = add(backfill_quarters, *folders)
    options.add_argument(
        "--first", type=date.fromisoformat, required=True, help="like 2021-04-01"
    )
    options.add_argument(
        "--last", type=date.fromisoformat, required=True, help="like 2024-04-01"
    )

    options = add(show_history)
    options.add_argument("path", help="history folder or file pattern")
    options.add_argument("--rows", type=int, default=20)

    options = add(import_history, "--output")
    options.add_argument(
        "batches", nargs="+", help="a folder, file or pattern per schema"
    )

    options = add(compact_requests, "--output")
    options.add_argument(
        "path", help="folder of results with request_id and screen_year"
    )

    options = add(run_query, "--data")
    options.add_argument("name", choices=list(discover_queries()), metavar="NAME")
    options.add_argument("--output", help=meanings["--output"])

    add(list_queries)
    return parser


def _add_ticker_arguments(options: argparse.ArgumentParser) -> argparse.ArgumentParser:
    options.add_argument(
        "--tickers", help="comma list; by default all tickers in the request log"
    )
    return options


def _add_run_arguments(options: argparse.ArgumentParser) -> argparse.ArgumentParser:
    options.add_argument(
        "--year", type=int, required=True, help="newest fiscal year to use"
    )
    options.add_argument(
        "--mean-years", type=int, default=3, help="years in each EPS mean"
    )
    options.add_argument("--strict", action="store_true", help="require more fields")
    options.add_argument(
        "--gaps-as-nan", action="store_true", help="let gaps earn points"
    )
    options.add_argument(
        "--fail-on-reject", action="store_true", help="stop at any bad ticker"
    )
    options.add_argument(
        "--overwrite", action="store_true", help="replace the stored history"
    )
    options.add_argument(
        "--labeled", action="store_true", help="store under the display labels"
    )
    options.add_argument("--jdbc-url", help="also append the results to this database")
    options.add_argument(
        "--table", default="ScreenResults", help="name of the table there"
    )
    return options


def _get_spark() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _load_requests(arguments: argparse.Namespace) -> DataFrame:
    if arguments.tickers is None:
        return read_table(_get_spark(), arguments.data, "screen_requests")
    return typed_lists(_get_spark(), [arguments.tickers])


def _build_config(arguments: argparse.Namespace) -> ScreenConfig:
    return ScreenConfig(
        arguments.year,
        mean_years=arguments.mean_years,
        strict=arguments.strict,
        gaps_as_nan=arguments.gaps_as_nan,
        fail_on_reject=arguments.fail_on_reject,
    )


def _build_destination(arguments: argparse.Namespace) -> Destination:
    sql_table = None
    if arguments.jdbc_url:
        credentials = {
            key: os.environ[variable]
            for key, variable in CREDENTIAL_ENV_VARS.items()
            if variable in os.environ
        }
        sql_table = SqlTable(arguments.jdbc_url, arguments.table, credentials)
    return Destination(
        arguments.output, arguments.overwrite, sql_table, arguments.labeled
    )


def _print_summary(screening: Screening) -> None:
    print(
        f"{screening.results.count()} tickers scored, {screening.rejects.count()} rejected"
    )
