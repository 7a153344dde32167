"""Replay stored tables through a streaming job to backfill its output or test it."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuescreen.session import overridden
from valuescreen.streaming.job import StreamJob
from valuescreen.workspace import glob_paths, create_scratch_path

_NUM_BATCHES = 3


def replay_tables(job: StreamJob, *tables: DataFrame) -> DataFrame:
    """Stream entire Parquet tables through a new job and return its final table.

    Rows arrive in several batches in storage order, including late and duplicate rows. The job
    stops after the first batch and resumes from its checkpoint for the remaining ones.
    """
    sources = [_ReplaySource(table) for table in tables]
    # AQE cannot coalesce state store partitions, so default to one partition per core.
    conf_key = "spark.sql.shuffle.partitions"
    num_partitions = job.spark.conf.get(
        conf_key, str(job.spark.sparkContext.defaultParallelism)
    )
    for batch_ids in (range(1), range(1, _NUM_BATCHES)):
        streams = [source.release(batch_ids) for source in sources]
        with overridden(job.spark, {conf_key: num_partitions}):
            job.catch_up(*streams)
    return job.read()


class _ReplaySource:
    """A file stream source that copies a stored table into an input directory in batches."""

    def __init__(self, table: DataFrame) -> None:
        self.table = table
        self.inbox = create_scratch_path(table.sparkSession, "inbox")
        max_row_index = table.select(F.max("_metadata.row_index")).first()[0] or 0
        self.rows_per_file = max_row_index // _NUM_BATCHES + 1

    def release(self, batch_ids: range) -> DataFrame:
        """Copy batches to the input directory and return a stream reading about one per trigger."""
        spark = self.table.sparkSession
        batch_dir = f"{self.inbox}/{batch_ids.start}"
        batch_id = F.floor(F.col("_metadata.row_index") / self.rows_per_file)
        writer = self.table.where(batch_id.isin(*batch_ids)).write
        writer.option("maxRecordsPerFile", self.rows_per_file).parquet(batch_dir)
        num_files = len(glob_paths(spark, f"{batch_dir}/*.parquet"))
        reader = spark.readStream.option(
            "maxFilesPerTrigger", math.ceil(num_files / len(batch_ids))
        )
        return reader.schema(self.table.schema).parquet(
            self.inbox, recursiveFileLookup=True
        )
