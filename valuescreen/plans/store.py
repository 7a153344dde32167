"""An append-only store of the five source tables, loaded incrementally from raw responses."""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from valuescreen.operators.combining import union_all
from valuescreen.plans.delivery import Destination
from valuescreen.plans.ingest import new_responses
from valuescreen.schemas import TABLE_SCHEMAS
from valuescreen.session import run_concurrently
from valuescreen.sources.payloads import to_source_tables, get_valid_responses
from valuescreen.sources.tables import SOURCE_TABLES, Sources
from valuescreen.workspace import materialize

# A landed quote or snapshot is stored with this offset plus its payload ID as its ID. It therefore
# wins fetch-time ties against the original rows, and landed rows sort the same in any load order.
LANDED_ID_BASE = 3 << 61

_MAX_SOURCE_ID = (1 << 61) - 1
_ID_COLUMNS = ("quote_id", "snapshot_id")


class LoadResult(NamedTuple):
    """The rows added by one load, and the tickers that had a valid response in it."""

    added: Sources
    tickers: DataFrame


class SourceStore:
    """A data directory of append-only source tables that supports one writer at a time.

    ``Sources.read`` and every command can read it like any other data directory. It also contains
    a ``quarantine`` table and a ``handled`` table with the IDs of the responses already loaded.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @classmethod
    def create(cls, folder: str, sources: Sources) -> Self:
        """Create a store in a new directory from a copy of ``sources``, including duplicates."""
        spark = sources.quotes.sparkSession
        write_tasks = [
            partial(_offset_ids(0, df).write.parquet, f"{folder}/{name}.parquet")
            for name, df in zip(SOURCE_TABLES, sources)
        ]
        run_concurrently(spark, write_tasks)
        return cls(spark, folder)

    def sources(self) -> Sources:
        """Read the current contents of the source tables."""
        return Sources.read(self.spark, self.folder)

    def load(self, payloads: DataFrame) -> LoadResult:
        """Append the new rows in ``payloads``, skipping already loaded responses before parsing.

        A quote or snapshot is appended once per response; other rows are deduplicated against the
        stored ones. An interrupted load can be completed by rerunning it.
        """
        with self.loading(payloads) as load_result:
            return load_result

    @contextmanager
    def loading(self, payloads: DataFrame) -> Iterator[LoadResult]:
        """Like ``load``, but mark the responses as handled only if the ``with`` block succeeds."""
        with new_responses(payloads, Destination(self.folder), "handled") as validated:
            tickers = materialize(
                get_valid_responses(validated).select("ticker").distinct(), "tickers"
            )
            existing = _get_duplicate_candidates(
                self.sources(), get_valid_responses(validated)
            ).narrowed_to(tickers)
            table_args = zip(SOURCE_TABLES, to_source_tables(validated), existing)
            added = run_concurrently(
                self.spark, [partial(self._add, *args) for args in table_args]
            )
            yield LoadResult(Sources._make(added), tickers)

    def _add(
        self, table_name: str, incoming: DataFrame, existing: DataFrame
    ) -> DataFrame:
        # Deduplicate with groupBy: it is null-safe, needs one shuffle and avoids sorting full rows.
        tagged_dfs = [
            _offset_ids(LANDED_ID_BASE, incoming).withColumn("is_new", F.lit(True)),
            existing.withColumn("is_new", F.lit(False)),
        ]
        deduped = (
            union_all(tagged_dfs)
            .groupBy(*TABLE_SCHEMAS[table_name].names)
            .agg(F.expr("every(is_new) AS is_new"))
        )
        added = materialize(deduped.where("is_new").drop("is_new"), table_name)
        added.write.mode("append").parquet(f"{self.folder}/{table_name}.parquet")
        return added


def summarize_loads(sources: Sources, loads: list[LoadResult]) -> DataFrame:
    """Return the row count, rows added by each load and latest date per source and ticker."""

    def select_row_dates(tables: Sources, load_no: int) -> Iterator[DataFrame]:
        for name, df in zip(SOURCE_TABLES, tables):
            time_col = "fetched_at" if "fetched_at" in df.columns else "action_date"
            yield df.selectExpr(
                f"'{name}' AS source",
                "ticker",
                f"date({time_col}) AS day",
                f"{load_no} AS load_no",
            )

    indexed_sources = enumerate([sources, *(load.added for load in loads)])
    row_dates = union_all(
        df
        for load_no, tables in indexed_sources
        for df in select_row_dates(tables, load_no)
    )
    return row_dates.groupBy("source", "ticker").agg(
        F.expr("count_if(load_no = 0) AS row_count"),
        *(
            F.expr(f"count_if(load_no = {n}) AS added_{n}")
            for n in range(1, len(loads) + 1)
        ),
        F.max("day").alias("newest_day"),
    )


def _get_duplicate_candidates(existing: Sources, responses: DataFrame) -> Sources:
    """Return the stored rows that ``responses`` could duplicate, using predicate pushdown.

    A candidate was fetched within the same time range and has an ID in the landed ID range.
    """
    time_range = responses.selectExpr(
        "string(min(fetched_at))", "string(max(fetched_at))"
    ).first()
    start, end = (F.lit(timestamp).cast("timestamp_ntz") for timestamp in time_range)
    conditions = {name: F.col(name) > _MAX_SOURCE_ID for name in _ID_COLUMNS}
    conditions["fetched_at"] = F.col("fetched_at").between(start, end) | F.isnull(
        "fetched_at"
    )

    def apply_filters(df: DataFrame) -> DataFrame:
        for name, condition in conditions.items():
            if name in df.columns:
                df = df.where(condition)
        return df

    return Sources._make(map(apply_filters, existing))


def _offset_ids(offset: int, df: DataFrame) -> DataFrame:
    """Add an offset to the ID columns. Fail if an ID could collide with the other ID range."""

    def offset_column(name: str) -> Column:
        range_error = F.raise_error(
            f"a store takes no {name} or payload_id beyond ±{_MAX_SOURCE_ID}"
        )
        in_range = F.col(name).between(-_MAX_SOURCE_ID, _MAX_SOURCE_ID)
        return F.when(in_range, F.col(name) + offset).otherwise(range_error)

    return df.withColumns(
        {name: offset_column(name) for name in _ID_COLUMNS if name in df.columns}
    )
