"""Queries that ingest raw responses into typed tables and merge them into stored tables."""

from pyspark.sql import DataFrame, SparkSession

from valuescreen.plans.audit import audit
from valuescreen.plans.ingest import ingest, quarantine
from valuescreen.plans.merges import merge_cells, replace_histories
from valuescreen.plans.store import summarize_loads
from valuescreen.queries.standard import (
    split_landed_batches,
    create_temp_destination,
    create_temp_store,
)
from valuescreen.schemas import ACTION_KEY, CELL_KEY
from valuescreen.sinks.batch_table import KeyedTable
from valuescreen.sources.payloads import validate_payloads, read_statements
from valuescreen.sources.tables import Sources, read_table
from valuescreen.workspace import create_scratch_path


def payload_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid responses, each with its failure reason."""
    payloads = read_table(spark, data_dir, "landed_payloads")
    return quarantine(payloads, create_temp_destination(spark)).drop(
        "fetched_at", "payload"
    )


def ingest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load quote and profile JSON into a typed table."""
    return _ingest(spark, data_dir, "quotes")


def ingest_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load screener snapshots, adding numeric versions of their two formatted string fields."""
    return _ingest(spark, data_dir, "snapshots")


def ingest_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten income statement and balance sheet matrices into a long-format table of cells."""
    return _ingest(spark, data_dir, "statements")


def ingest_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load dividend and split CSV, keeping each exchange's local date."""
    return _ingest(spark, data_dir, "actions")


def ingest_earnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten earnings JSON into one row per annual report."""
    return _ingest(spark, data_dir, "earnings")


def load_landed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the responses into a source store in four batches and count the rows each added."""
    store = create_temp_store(spark, data_dir)
    loads = [store.load(batch) for batch in split_landed_batches(spark, data_dir)]
    return summarize_loads(store.sources(), loads)


def audit_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, conflicting, incomplete and invalid rows per source and ticker."""
    return audit(Sources.read(spark, data_dir), create_temp_destination(spark))


def merge_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a table of current statement cells, then upsert the newly landed cells into it."""
    table = KeyedTable(spark, create_scratch_path(spark, "cells"), CELL_KEY)
    merge_cells(table, read_table(spark, data_dir, "statement_cells"))
    payloads = read_table(spark, data_dir, "landed_payloads")
    return merge_cells(table, read_statements(validate_payloads(payloads)))


def replace_action_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a table of distinct actions, apply the landed histories and count the changes."""
    table = KeyedTable(spark, create_scratch_path(spark, "actions"), ACTION_KEY)
    table.replace(0, read_table(spark, data_dir, "corporate_actions").distinct())
    return replace_histories(table, read_table(spark, data_dir, "landed_payloads"))


def _ingest(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return ingest(
        read_table(spark, data_dir, "landed_payloads"),
        table,
        create_temp_destination(spark),
    )
