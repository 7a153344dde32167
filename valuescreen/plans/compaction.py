"""Compact an append-only history into current results and an archive of superseded ones."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valuescreen.operators.combining import union_all
from valuescreen.operators.picking import get_latest_per_key
from valuescreen.sinks.batch_table import BatchTable
from valuescreen.workspace import materialize

RESULT_KEY = ("ticker", "screen_year")
RESULT_ORDER = ("last_update", "request_id")


def compact_history(
    history: DataFrame,
    current_table: BatchTable,
    archive_table: BatchTable,
    keys: Sequence[str] = RESULT_KEY,
    order_by: Sequence[str] = RESULT_ORDER,
) -> None:
    """Overwrite ``current_table`` with the latest row per key and ``archive_table`` with the rest.

    Both are staged first, and published only if together they contain exactly the history's rows.
    Ties in ``order_by`` are broken by a row digest, and duplicates of a current row are archived,
    so compaction is idempotent.
    """
    # Group by a digest, because grouping by the columns themselves would normalize -0.0 to 0.0.
    hashed_df = history.withColumn("_digest", _digest())
    latest_df = materialize(
        get_latest_per_key(hashed_df, keys, [*order_by, "_digest"]), "current"
    )
    duplicate_counts_df = hashed_df.groupBy("_digest").count().where("count > 1")
    duplicates_df = latest_df.join(duplicate_counts_df, "_digest").selectExpr(
        "*", "explode(sequence(2, count))"
    )
    archive_dfs = (hashed_df.join(latest_df, "_digest", "left_anti"), duplicates_df)
    superseded_df = materialize(
        union_all(archive_dfs).select(*history.columns), "archive"
    )
    current_df = latest_df.select(*history.columns)
    if _compute_checksum(current_df.union(superseded_df)) != _compute_checksum(history):
        raise RuntimeError(
            "compaction lost, doubled or changed rows, so nothing was published"
        )
    # Publish the archive first: a reader between the two writes may see duplicates but loses no rows.
    archive_table.replace(archive_table.next_batch(), superseded_df)
    current_table.replace(current_table.next_batch(), current_df)


def with_archive_counts(
    current_df: DataFrame, archive_df: DataFrame, keys: Sequence[str] = RESULT_KEY
) -> DataFrame:
    """Add each key's ``archived_rows`` count and ``first_update`` to its current row."""
    versions_df = union_all(
        [current_df, archive_df.withColumn("is_archived", F.lit(True))]
    )
    counts_df = versions_df.groupBy(*keys).agg(
        F.min("last_update").alias("first_update"),
        F.count("is_archived").alias("archived_rows"),
    )
    return current_df.join(counts_df, list(keys))


def _digest() -> Column:
    json_options = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
    return F.sha2(F.to_json(F.struct("*"), json_options), 256)


def _compute_checksum(rows: DataFrame) -> tuple:
    """Return an order-independent checksum: the row count and the sum of the row hashes."""
    row_hash = F.xxhash64(_digest()).cast("decimal(38, 0)")
    return tuple(rows.agg(F.count("*"), F.sum(row_hash)).first())
