"""Screening jobs over typed sources, read from stored tables or raw files."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from valuescreen.config import ScreenConfig
from valuescreen.operators.combining import union_all
from valuescreen.plans.delivery import Destination, write_outputs
from valuescreen.plans.store import SourceStore
from valuescreen.screen.assessment import Screening, screen_facts
from valuescreen.screen.facts import build_facts, drop_superseded_rows
from valuescreen.session import run_concurrently
from valuescreen.sources.files import FILE_FORMATS, load_files
from valuescreen.sources.requests import get_distinct_tickers
from valuescreen.sources.tables import Sources
from valuescreen.workspace import materialize


def run_screen(
    requests: DataFrame,
    sources: Sources,
    config: ScreenConfig,
    destination: Destination,
) -> Screening:
    """Screen every ticker in the ``tickers_list`` column of ``requests`` and write the outputs."""
    return run_screens(requests, sources, [config], destination)[0]


def run_screens(
    requests: DataFrame,
    sources: Sources,
    configs: Sequence[ScreenConfig],
    destination: Destination,
) -> list[Screening]:
    """Run and write one screen per configuration, in order, reading the sources only once."""
    facts = materialize_requested_facts(requests, sources)
    screenings = [screen_facts(facts, config) for config in configs]
    for screening, config in zip(screenings, configs):
        write_outputs(screening, config, destination)
    return screenings


def load_and_screen(
    store: SourceStore,
    payloads: DataFrame,
    requests: DataFrame,
    config: ScreenConfig,
    destination: Destination,
) -> Screening:
    """Run the daily job: load new responses into the store, then screen from the full store."""
    store.load(payloads)
    return run_screen(requests, store.sources(), config, destination)


def run_screen_from_files(
    spark: SparkSession,
    table_paths: Mapping[str, str],
    config: ScreenConfig,
    destination: Destination,
) -> Screening:
    """Run the screen from JSON or CSV files, given one directory per table name.

    Records that do not match their table's schema are written to ``unreadable_records``.
    """
    load_tasks = [
        partial(load_files, spark, name, table_paths[name]) for name in FILE_FORMATS
    ]
    loaded = dict(zip(FILE_FORMATS, run_concurrently(spark, load_tasks)))
    destination.write(
        "unreadable_records", union_all(result.unreadable for result in loaded.values())
    )
    tables = {name: result.records for name, result in loaded.items()}
    return run_screen(
        tables["screen_requests"], Sources.from_tables(tables), config, destination
    )


def materialize_requested_facts(requests: DataFrame, sources: Sources) -> DataFrame:
    """Materialize the requested tickers' facts so that all outputs use the same source snapshot."""
    facts = build_facts(
        prune_sources(requests, sources), get_distinct_tickers(requests)
    )
    return materialize(facts, "facts")


def prune_sources(requests: DataFrame, sources: Sources) -> Sources:
    """Filter out rows that cannot affect the current facts of the requested tickers.

    Ticker lists passed as arguments are local to the driver, so they are pushed down to the scans.
    """
    if not requests.isLocal():
        return drop_superseded_rows(sources)
    tickers_csv = ",".join(row.tickers_list or "" for row in requests.collect())
    return sources.only(
        sorted({ticker.strip(" ") for ticker in tickers_csv.split(",")})
    )
