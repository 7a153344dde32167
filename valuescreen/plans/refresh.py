"""Incrementally refresh the current results table without rescreening the whole market."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuescreen.config import ScreenConfig
from valuescreen.plans.delivery import Destination, enforce_reject_policy
from valuescreen.plans.store import SourceStore
from valuescreen.screen.assessment import screen_facts, with_run_timestamp
from valuescreen.screen.facts import build_facts
from valuescreen.sinks.batch_table import KeyedTable
from valuescreen.sources.requests import get_distinct_tickers
from valuescreen.workspace import materialize


def refresh_results(
    results_table: KeyedTable,
    requests: DataFrame,
    store: SourceStore,
    payloads: DataFrame,
    config: ScreenConfig,
    destination: Destination,
) -> DataFrame:
    """Load new responses into the store, then screen and upsert only the affected tickers.

    The store retains responses from earlier refreshes and the latest fetch takes precedence, so
    replaying an old response does not overwrite newer data. Returns the refreshed table with each
    row's ``outcome``: inserted, refreshed or kept.
    """
    existing_tickers = results_table.read().select(
        "ticker", F.lit(True).alias("_known")
    )
    with store.loading(payloads) as load_result:
        affected_tickers = materialize(
            load_result.tickers.join(get_distinct_tickers(requests), "ticker"),
            "touched",
        )
        facts = materialize(
            build_facts(
                store.sources().narrowed_to(affected_tickers), affected_tickers
            ),
            "facts",
        )
        results, rejects = screen_facts(facts, config)
        enforce_reject_policy(rejects, config)
        destination.write("rejects", with_run_timestamp(rejects, config))
        results_table.upsert(results_table.next_batch(), results, deletions=rejects)

    outcome = (
        F.when(F.isnull("_known"), "inserted")
        .when(F.col("_touched"), "refreshed")
        .otherwise("kept")
    )
    return (
        results_table.read()
        .join(existing_tickers, "ticker", "left")
        .join(affected_tickers.withColumn("_touched", F.lit(True)), "ticker", "left")
        .withColumn("outcome", outcome)
        .drop("_known", "_touched")
    )
