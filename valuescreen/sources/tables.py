"""Readers for the stored Parquet tables."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuescreen.schemas import TABLE_SCHEMAS

SOURCE_TABLES = (
    "stock_quotes",
    "screener_snapshots",
    "statement_cells",
    "corporate_actions",
    "annual_earnings",
)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet``, a file or directory, with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Read the named tables from a data directory."""
    return [read_table(spark, data_dir, name) for name in table_names]


class Sources(NamedTuple):
    """The five input tables of a screen, in ``SOURCE_TABLES`` order."""

    quotes: DataFrame
    snapshots: DataFrame
    statements: DataFrame
    actions: DataFrame
    earnings: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> Self:
        """Read the source tables from a data directory."""
        return cls(*read_tables(spark, data_dir, *SOURCE_TABLES))

    @classmethod
    def from_tables(cls, tables: Mapping[str, DataFrame]) -> Self:
        """Select the source tables from a mapping of table name to DataFrame."""
        return cls(*(tables[name] for name in SOURCE_TABLES))

    def only(self, tickers: Sequence[str]) -> Self:
        """Filter each table to ``tickers`` with a predicate that is pushed down to Parquet."""
        return self._map(lambda df: df.where(F.col("ticker").isin(list(tickers))))

    def narrowed_to(self, tickers_df: DataFrame) -> Self:
        """Semi-join each table to ``tickers_df``. Materialize it first so Spark knows its size."""
        return self._map(
            lambda df: df.join(tickers_df.select("ticker"), "ticker", "left_semi")
        )

    def _map(self, transform: Callable[[DataFrame], DataFrame]) -> Self:
        return self._make(map(transform, self))
