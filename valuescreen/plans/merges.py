"""Merge new responses into deduplicated tables of statement cells and corporate actions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuescreen.functions.numbers import nan_to_null
from valuescreen.functions.times import truncate_to_day
from valuescreen.operators.combining import salted_join, union_all
from valuescreen.operators.picking import get_max_per_key, get_latest_per_key
from valuescreen.schemas import ACTION_KEY, CELL_KEY, PAYLOAD_ORDER
from valuescreen.sinks.batch_table import KeyedTable
from valuescreen.sources.payloads import (
    validate_payloads,
    read_actions,
    get_valid_responses,
)
from valuescreen.workspace import materialize


def merge_cells(table: KeyedTable, cells: DataFrame) -> DataFrame:
    """Upsert statement rows into a table keyed by ``CELL_KEY``, creating it if necessary.

    Each cell keeps the latest fetch, even if its amount is null, with ties going to the larger
    amount. Amounts are therefore independent of how rows are batched or replayed. The audit columns
    ``inserted_in`` and ``changed_in`` hold the batches that inserted the cell and last changed its
    amount. Returns the table with each cell's merge ``outcome``: inserted, updated or unchanged.
    """
    batch_id = table.next_batch()
    version = F.struct("fetched_at", nan_to_null("amount").alias("amount"))
    incoming = get_max_per_key(cells, CELL_KEY, {"new": version})
    if not table.batches():
        audit_cols = (
            F.lit(batch_id).alias(name) for name in ("inserted_in", "changed_in")
        )
        table.replace(
            batch_id,
            incoming.select(*CELL_KEY, "new.amount", "new.fetched_at", *audit_cols),
        )
    else:
        newer_cells = incoming.join(table.read(), list(CELL_KEY), "left").where(
            F.col("new") > version
        )
        prev_changed_in = F.when(
            F.col("new.amount").eqNullSafe(F.col("amount")), F.col("changed_in")
        )
        changes = newer_cells.select(
            *CELL_KEY,
            "new.amount",
            "new.fetched_at",
            F.coalesce("inserted_in", F.lit(batch_id)).alias("inserted_in"),
            F.coalesce(prev_changed_in, F.lit(batch_id)).alias("changed_in"),
        )
        table.upsert(batch_id, changes)
    outcome = (
        F.when(F.col("inserted_in") == batch_id, "inserted")
        .when(F.col("changed_in") == batch_id, "updated")
        .otherwise("unchanged")
    )
    return table.read().select(
        *CELL_KEY, "amount", "fetched_at", outcome.alias("outcome")
    )


def replace_histories(table: KeyedTable, payloads: DataFrame) -> DataFrame:
    """Replace each ticker's actions in a table keyed by ``ACTION_KEY`` with its latest history.

    A response contains a ticker's full history, so stored actions missing from it are deleted,
    unless they are dated after its fetch date. Returns per-ticker counts of actions ``kept``,
    ``added`` and ``removed``, and the ``last_action_date`` after the merge.
    """
    responses = get_valid_responses(validate_payloads(payloads), "actions")
    latest_responses = materialize(
        get_latest_per_key(responses, ["ticker"], PAYLOAD_ORDER), "histories"
    )
    changes = materialize(_diff_actions(table.read(), latest_responses), "changes")
    table.upsert(
        table.next_batch(),
        changes.where("change = 'added'").drop("change"),
        deletions=changes.where("change = 'removed'"),
    )
    current_actions = table.read().withColumn("change", F.lit("present"))
    return (
        union_all([current_actions, changes, latest_responses.select("ticker")])
        .groupBy("ticker")
        .agg(
            F.expr("count_if(change = 'present') - count_if(change = 'added') AS kept"),
            F.expr("count_if(change = 'added') AS added"),
            F.expr("count_if(change = 'removed') AS removed"),
            F.expr(
                "max(action_date) FILTER (WHERE change = 'present') AS last_action_date"
            ),
        )
    )


def _diff_actions(existing: DataFrame, latest_responses: DataFrame) -> DataFrame:
    """Return the actions to add and remove. Uses groupBy, which unlike a join is null-safe."""
    tagged_dfs = [
        existing.withColumn("change", F.lit("removed")),
        read_actions(latest_responses)
        .select(*ACTION_KEY, F.lit("added").alias("change"))
        .distinct(),
    ]
    symmetric_diff = (
        union_all(tagged_dfs)
        .groupBy(*ACTION_KEY)
        .agg(F.count("*").alias("sides"), F.expr("bool_or(change = 'added') AS is_new"))
        .where("sides = 1")
    )
    coverage = latest_responses.select(
        "ticker", truncate_to_day("fetched_at").alias("covered_until")
    )
    return (
        salted_join(symmetric_diff, coverage, ["ticker"], spread_by=ACTION_KEY)
        .where("is_new OR action_date <= covered_until")
        .selectExpr(*ACTION_KEY, "if(is_new, 'added', 'removed') AS change")
    )
