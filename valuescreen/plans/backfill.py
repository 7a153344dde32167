"""Backfill point-in-time screening results, using only the data available at each cutoff."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuescreen.config import EPS_YEARS, ScreenConfig
from valuescreen.schemas import RESULT_SCHEMA
from valuescreen.screen.assessment import score_facts
from valuescreen.screen.facts import build_facts_at_cutoffs
from valuescreen.sources.tables import Sources
from valuescreen.workspace import glob_paths

_FIRST_MONTH_WITH_REPORTS = 4


def get_last_reported_year(cutoff: date) -> int:
    """Return the latest fiscal year that companies are expected to have reported by ``cutoff``."""
    return cutoff.year - (1 if cutoff.month >= _FIRST_MONTH_WITH_REPORTS else 2)


def screen_at_cutoffs(
    sources: Sources, cutoffs: Sequence[date], config: ScreenConfig
) -> DataFrame:
    """Return screening results per cutoff (``as_of``) and ticker, in one pass over the sources.

    Each cutoff uses only the rows fetched, and the actions dated, before the start of that day. Its
    ``screen_year`` comes from ``get_last_reported_year`` and overrides the year in ``config``.
    """
    year_by_cutoff = {cutoff: get_last_reported_year(cutoff) for cutoff in cutoffs}
    fiscal_years = sorted(
        {
            year - offset
            for year in year_by_cutoff.values()
            for offset in range(EPS_YEARS)
        }
    )
    year_lookup = F.map_from_arrays(
        F.lit(list(year_by_cutoff)), F.lit(list(year_by_cutoff.values()))
    )
    facts_df = build_facts_at_cutoffs(sources, cutoffs, fiscal_years)
    with_year_df = facts_df.withColumn(
        "screen_year", F.try_element_at(year_lookup, "as_of")
    )
    return score_facts(with_year_df, config, F.col("screen_year")).select(
        "as_of", "screen_year", *RESULT_SCHEMA.names
    )


def backfill(
    sources: Sources, cutoffs: Sequence[date], config: ScreenConfig, path: str
) -> DataFrame:
    """Overwrite one partition per cutoff, leaving all other partitions unchanged.

    A cutoff with no results is left empty. Returns the full table at ``path`` after the write.
    """
    results_df = screen_at_cutoffs(sources, cutoffs, config)
    spark = results_df.sparkSession
    partition_dirs = [f"{path}/as_of={cutoff}" for cutoff in cutoffs]
    previous_files = {
        partition_dir: glob_paths(spark, f"{partition_dir}/*.parquet")
        for partition_dir in partition_dirs
    }
    writer = results_df.hint("rebalance", "as_of").write.partitionBy("as_of")
    writer.option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(path)
    # Dynamic partition overwrite skips partitions with no new rows, so clear those explicitly.
    for partition_dir, files in previous_files.items():
        if files and files == glob_paths(spark, f"{partition_dir}/*.parquet"):
            results_df.drop("as_of").limit(0).write.mode("overwrite").parquet(
                partition_dir
            )
    return (
        spark.read.schema(results_df.schema).parquet(path).select(*results_df.columns)
    )
