"""A series of yearly screening runs that can be resumed after an interruption at any point."""

from collections.abc import Iterator, Sequence
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuescreen.config import ScreenConfig
from valuescreen.plans.delivery import enforce_reject_policy
from valuescreen.plans.market import materialize_requested_facts
from valuescreen.screen.assessment import screen_facts
from valuescreen.sinks.batch_table import BatchTable
from valuescreen.sources.tables import Sources


class YearlySeries:
    """Appends each run to ``history`` with its ``screen_year``, then overwrites ``current``.

    The year is the batch ID in both tables, so the tables themselves act as the job's checkpoint.
    No other state is kept.
    """

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        self.history = BatchTable(spark, f"{base_path}/history")
        self.current = BatchTable(spark, f"{base_path}/current")

    def run(
        self, requests: DataFrame, sources: Sources, configs: Sequence[ScreenConfig]
    ) -> None:
        """Run all pending writes."""
        for _ in self.writes(requests, sources, configs):
            pass

    def writes(
        self, requests: DataFrame, sources: Sources, configs: Sequence[ScreenConfig]
    ) -> Iterator[tuple[str, int]]:
        """Run the pending writes one at a time, yielding the table name and year after each.

        The sources are read at most once, and not at all if the history is complete. ``current``
        is copied from the history, so the two stay consistent if the sources change between runs.
        """
        years = [config.year for config in configs]
        if years != sorted(set(years)):
            raise ValueError(f"years must be distinct and ascending, not {years}")
        get_facts = cache(lambda: materialize_requested_facts(requests, sources))
        for config in configs:
            year = config.year
            if year not in self.history.batches():
                results, rejects = screen_facts(get_facts(), config)
                enforce_reject_policy(rejects, config)
                self.history.append(
                    year, results.withColumn("screen_year", F.lit(year))
                )
                yield "history", year
            if year not in self.current.batches():
                self.current.replace(year, self.history.read_batch(year))
                yield "current", year
