"""Parquet tables that are updated in numbered, atomically committed batches.

Every write goes to a new subdirectory, ``_batch=<number>/_write=<kind>-<id>``, and is committed
once Spark writes its ``_SUCCESS`` marker there. Nothing is renamed or deleted, so this is safe on
object stores and readers keep a consistent snapshot during writes. Writes are idempotent: writing
a committed batch ID again is a no-op, so an interrupted job or replayed micro-batch can be rerun.
A table supports one writer at a time. Each instance lists the directory once and then tracks only
its own writes, so create a new instance to see later commits from other writers.
"""

import re
from collections.abc import Sequence
from functools import cached_property
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuescreen.operators.combining import union_all
from valuescreen.operators.picking import get_latest_per_key
from valuescreen.workspace import glob_paths

_SUCCESS_MARKER_PATTERN = re.compile(
    r"(?P<folder>.*/_batch=(?P<batch>\d+)/_write=(?P<kind>[a-z]+)-\w+)/_SUCCESS"
)
_DELETED_COLUMN = "_deleted"


class _BatchWrite(NamedTuple):
    batch: int
    folder: str
    is_whole: bool


class BatchTable:
    """A table that is appended to or overwritten, one numbered batch at a time."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return [write.batch for write in self._writes]

    def next_batch(self) -> int:
        """Return the ID after the last committed batch, or 0 if there is none."""
        return max(self.batches(), default=-1) + 1

    def pieces(self) -> int:
        """Return the number of writes that a read has to merge."""
        return len(self._live_writes())

    def append(self, batch_id: int, rows: DataFrame) -> None:
        """Append ``rows``, unless this batch is already committed."""
        self._write(batch_id, rows, "part")

    def replace(self, batch_id: int, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``, unless this batch is already committed."""
        self._write(batch_id, rows, "whole")

    def read(self) -> DataFrame:
        """Read the table as of its last committed batch."""
        return self._scan(self._live_writes()).drop("_batch")

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read the rows written by one committed batch."""
        return self._scan(
            [write for write in self._writes if write.batch == batch_id]
        ).drop("_batch")

    def _write(self, batch_id: int, rows: DataFrame, kind: str) -> None:
        committed_ids = self.batches()
        if batch_id in committed_ids:
            return
        if batch_id < max(committed_ids, default=0):
            raise ValueError(f"batch {batch_id} comes too late for {self.path}")
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        try:
            writer.parquet(f"{self.path}/_batch={batch_id}/_write={kind}-{uuid4().hex}")
        finally:
            self._writes.extend(self._listed(str(batch_id)))

    @cached_property
    def _writes(self) -> list[_BatchWrite]:
        return self._listed("*")

    def _listed(self, batch_glob: str) -> list[_BatchWrite]:
        markers = glob_paths(
            self.spark, f"{self.path}/_batch={batch_glob}/_write=*/_SUCCESS"
        )
        writes = (
            _BatchWrite(int(match["batch"]), match["folder"], match["kind"] == "whole")
            for match in map(_SUCCESS_MARKER_PATTERN.fullmatch, markers)
        )
        return sorted({write.batch: write for write in writes}.values())

    def _live_writes(self) -> list[_BatchWrite]:
        """Return the latest full snapshot, if any, and all subsequent writes."""
        writes = self._writes
        start = max(
            (index for index, write in enumerate(writes) if write.is_whole), default=0
        )
        return writes[start:]

    def _scan(self, writes: Sequence[_BatchWrite]) -> DataFrame:
        if not writes:
            raise FileNotFoundError(f"no finished batch in {self.path}")
        reader = self.spark.read.option("basePath", self.path)
        return reader.parquet(*(write.folder for write in writes)).drop("_write")


class KeyedTable(BatchTable):
    """A batch table with one row per key, updated by upserts. Key comparison is null-safe.

    An upsert writes only the changed rows, and reads return the latest row for each key. Once
    ``compact_after`` writes have accumulated, the next upsert compacts them into a full snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        compact_after: int = 32,
    ) -> None:
        super().__init__(spark, path)
        self.keys = list(keys)
        self.compact_after = compact_after

    def append(self, batch_id: int, rows: DataFrame) -> None:
        self.upsert(batch_id, rows)

    def replace(self, batch_id: int, rows: DataFrame) -> None:
        super().replace(batch_id, rows.withColumn(_DELETED_COLUMN, F.lit(False)))

    def upsert(
        self, batch_id: int, rows: DataFrame, deletions: DataFrame | None = None
    ) -> None:
        """Atomically upsert ``rows`` and delete the keys in ``deletions``.

        Each key may appear at most once across both DataFrames.
        """
        changes = rows.withColumn(_DELETED_COLUMN, F.lit(False))
        if deletions is not None:
            tombstones = deletions.select(
                *self.keys, F.lit(True).alias(_DELETED_COLUMN)
            )
            changes = union_all([changes, tombstones])
        writes = self._live_writes()
        if len(writes) < self.compact_after:
            super().append(batch_id, changes)
        else:
            changelog = union_all(
                [self._scan(writes), changes.withColumn("_batch", F.lit(batch_id))]
            )
            self.replace(batch_id, _drop_tombstones(self._newest(changelog)))

    def read(self) -> DataFrame:
        writes = self._live_writes()
        changelog = self._scan(writes)
        if len(writes) == 1:
            return _drop_tombstones(changelog)
        if not writes[0].is_whole:
            return _drop_tombstones(self._newest(changelog))
        # Keep the large base snapshot out of the aggregation, so it is not shuffled when there
        # are few changes.
        is_base = F.col("_batch") == writes[0].batch
        changes = changelog.where(~is_base)
        changed_keys = changes.select(F.struct(*self.keys).alias("_key"))
        unchanged_df = changelog.where(is_base).join(
            changed_keys, F.struct(*self.keys) == F.col("_key"), "left_anti"
        )
        return _drop_tombstones(unchanged_df.unionByName(self._newest(changes)))

    def _newest(self, changelog: DataFrame) -> DataFrame:
        return get_latest_per_key(changelog, self.keys, ["_batch"]).select(
            *changelog.columns
        )


def _drop_tombstones(changelog: DataFrame) -> DataFrame:
    return changelog.where(~F.col(_DELETED_COLUMN)).drop("_batch", _DELETED_COLUMN)
