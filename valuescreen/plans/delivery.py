"""Write the outputs of a screening run."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from valuescreen.config import ScreenConfig
from valuescreen.screen.assessment import Screening, with_run_timestamp
from valuescreen.session import run_concurrently
from valuescreen.sinks.history import to_display_labels
from valuescreen.sinks.sql_table import SqlTable
from valuescreen.workspace import glob_paths

_MAX_REJECTS_SHOWN = 5


class RejectedTickersError(ValueError):
    """Raised when a run with ``fail_on_reject`` set has tickers that cannot be screened."""


@dataclass(frozen=True)
class Destination:
    """The output location and write options for a job.

    Attributes:
        folder: Root directory with a Parquet subdirectory per output, such as ``history``.
        overwrite: Overwrite those subdirectories instead of appending to them.
        sql_table: An optional SQL table that the results are also appended to.
        labeled: Write the history with display labels as column names.
    """

    folder: str
    overwrite: bool = False
    sql_table: SqlTable | None = None
    labeled: bool = False

    @property
    def history(self) -> str:
        """The path of the results history."""
        return self.path("history")

    @property
    def mode(self) -> str:
        """The Spark save mode for the outputs."""
        return "overwrite" if self.overwrite else "append"

    def path(self, output_name: str) -> str:
        """Return the path of an output."""
        return f"{self.folder}/{output_name}"

    def write(self, output_name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` to an output and return the output's full contents after the write."""
        df.write.mode(self.mode).parquet(self.path(output_name))
        return df.sparkSession.read.schema(df.schema).parquet(self.path(output_name))

    def write_all(self, outputs: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Call ``write`` for several outputs concurrently and return the results by output name."""
        spark = next(iter(outputs.values())).sparkSession
        write_jobs = [
            partial(self.write, output_name, df) for output_name, df in outputs.items()
        ]
        return dict(zip(outputs, run_concurrently(spark, write_jobs)))

    def unstored(
        self, output_name: str, df: DataFrame, key: str = "payload_id"
    ) -> DataFrame:
        """Return the rows whose key is not yet in the output, or all rows in overwrite mode."""
        if self.overwrite or not glob_paths(df.sparkSession, self.path(output_name)):
            return df
        existing_keys_df = df.sparkSession.read.schema(df.select(key).schema).parquet(
            self.path(output_name)
        )
        return df.join(existing_keys_df, key, "left_anti").select(*df.columns)


def write_outputs(
    screening: Screening,
    config: ScreenConfig,
    destination: Destination,
    **extra_outputs: DataFrame,
) -> None:
    """Write a run's results, rejects and ``extra_outputs``, then append to the SQL table, if any."""
    enforce_reject_policy(screening.rejects, config)
    rejects_df = with_run_timestamp(screening.rejects, config)
    history_df = (
        to_display_labels(screening.results)
        if destination.labeled
        else screening.results
    )
    destination.write_all(
        {"history": history_df, "rejects": rejects_df, **extra_outputs}
    )
    if destination.sql_table is not None:
        destination.sql_table.append(screening.results)


def enforce_reject_policy(rejects_df: DataFrame, config: ScreenConfig) -> None:
    """Raise ``RejectedTickersError`` if ``fail_on_reject`` is set and there are any rejects."""
    if not config.fail_on_reject:
        return
    sample_rows = rejects_df.orderBy("ticker").take(_MAX_REJECTS_SHOWN)
    if sample_rows:
        details = ", ".join(f"{row.ticker} ({row.reasons})" for row in sample_rows)
        raise RejectedTickersError(f"cannot screen every ticker, among them {details}")
