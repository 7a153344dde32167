"""Base classes for streaming jobs: output directory, checkpointing and exactly-once writes."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from valuescreen.session import overridden
from valuescreen.sinks.batch_table import KeyedTable
from valuescreen.workspace import scratch_scope

_ROCKSDB_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count costs a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint under one directory.

    To resume after a stop or a crash, start a job of the same class on the same directory.
    """

    def __init__(self, spark: SparkSession, job_dir: str) -> None:
        self.spark = spark
        self.folder = job_dir

    @abstractmethod
    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the job's query and sink without starting the query."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the job's main table as of the last completed micro-batch."""

    def start(self, *streams: DataFrame, **trigger_options) -> StreamingQuery:
        """Start or resume the job, passing ``trigger_options`` to ``DataStreamWriter.trigger``."""
        writer = self.writer(*streams)
        if trigger_options:
            writer = writer.trigger(**trigger_options)
        state_conf = {
            key: self.spark.conf.get(key, default)
            for key, default in _ROCKSDB_STATE_STORE_CONFIG.items()
        }
        with overridden(self.spark, state_conf):
            return writer.start(checkpointLocation=f"{self.folder}/checkpoint")

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        query = self.start(*streams, availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()


class UpsertJob(StreamJob):
    """A streaming job that upserts into the table ``name``, with ``keys`` as its primary key."""

    name: str
    keys: Sequence[str]

    def __init__(self, spark: SparkSession, job_dir: str) -> None:
        super().__init__(spark, job_dir)
        self.open_tables()

    def open_tables(self) -> None:
        """Open the job's tables in their current state. Called again on every start."""
        self.table = self._main_table()

    @abstractmethod
    def changes(self, stream_df: DataFrame) -> DataFrame:
        """Build the streaming query, which runs in update output mode."""

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert one micro-batch of query output into the table."""
        self.table.upsert(batch_id, batch_df)

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        self.open_tables()
        return (
            self.changes(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(self._store_once)
        )

    def read(self) -> DataFrame:
        return self._main_table().read()

    def _main_table(self) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.folder}/{self.name}", self.keys)

    def _store_once(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id in self.table.batches():
            # The job stopped after writing this batch but before committing the checkpoint. Spark
            # only saves a batch's state when its rows are computed, so write them to a noop sink.
            batch_df.write.format("noop").mode("append").save()
        else:
            with scratch_scope(self.spark):
                self.store(batch_df, batch_id)
