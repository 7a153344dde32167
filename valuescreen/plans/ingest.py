"""Ingest raw provider responses into typed tables, quarantining the invalid ones."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuescreen.plans.delivery import Destination
from valuescreen.sources import payloads
from valuescreen.workspace import materialize

Reader = Callable[[DataFrame], DataFrame]


class IngestSpec(NamedTuple):
    """A typed table's source feeds, its row reader, and an optional reader for its bad records."""

    feeds: tuple[str, ...]
    rows: Reader
    bad_records: Reader | None = None


INGEST_SPECS = {
    "quotes": IngestSpec(("quote",), payloads.read_quotes),
    "snapshots": IngestSpec(("snapshot",), payloads.read_snapshots),
    "statements": IngestSpec(
        payloads.STATEMENT_FEEDS, payloads.read_statements, payloads.undated_cells
    ),
    "actions": IngestSpec(
        ("actions",), payloads.read_actions, payloads.bad_action_lines
    ),
    "earnings": IngestSpec(("earnings",), payloads.read_earnings),
}


def ingest(landed: DataFrame, table_name: str, destination: Destination) -> DataFrame:
    """Load a table from ``INGEST_SPECS`` into the output of the same name and return that table.

    Invalid responses go to ``quarantine``, and malformed cells or lines within valid responses go
    to ``bad_records``. The load is idempotent: reloading a response or retrying an interrupted load
    adds no duplicates.
    """
    spec = INGEST_SPECS[table_name]
    feed_df = landed.where(F.col("feed").isin(*spec.feeds))
    with new_responses(feed_df, destination, f"handled_{table_name}") as validated_df:
        outputs = {table_name: spec.rows(validated_df)}
        if spec.bad_records is not None:
            outputs["bad_records"] = spec.bad_records(validated_df)
        new_records = {
            name: destination.unstored(name, df) for name, df in outputs.items()
        }
        return destination.write_all(new_records)[table_name]


def quarantine(landed: DataFrame, destination: Destination) -> DataFrame:
    """Quarantine each invalid response once, without loading the rest, and return the quarantine.

    Redeliveries are deduplicated after validation, so only the few invalid responses are shuffled.
    """
    invalid_df = payloads.get_invalid_responses(
        payloads.validate_payloads(landed)
    ).distinct()
    return destination.write(
        "quarantine", destination.unstored("quarantine", invalid_df)
    )


@contextmanager
def new_responses(
    landed: DataFrame, destination: Destination, ledger: str
) -> Iterator[DataFrame]:
    """Parse and yield the responses that are not yet in ``ledger`` or the quarantine.

    Valid responses are recorded in the ledger, and invalid ones quarantined, only after the ``with``
    block succeeds. After a failure they are reprocessed, so the block must be idempotent.
    """
    unprocessed_df = destination.unstored(
        "quarantine", destination.unstored(ledger, landed)
    )
    validated_df = materialize(
        payloads.deduplicate_responses(unprocessed_df), "responses"
    )
    yield validated_df
    processed_ids_df = payloads.get_valid_responses(validated_df).select("payload_id")
    destination.write_all(
        {
            ledger: processed_ids_df,
            "quarantine": payloads.get_invalid_responses(validated_df),
        }
    )
