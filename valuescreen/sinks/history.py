"""The Parquet history of screening runs, always stored with the 58 result columns in order."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from valuescreen.operators.combining import union_all
from valuescreen.schemas import RESULT_SCHEMA, RESULT_LABELS


def write_history(results: DataFrame, path: str, mode: str = "append") -> None:
    """Append a run to the history, or replace the history if ``mode="overwrite"``."""
    results.select(*RESULT_SCHEMA.names).to(RESULT_SCHEMA).write.mode(mode).parquet(
        path
    )


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """Read all stored runs from a history directory or glob pattern.

    Each file may use either the result column names or their display labels.
    """
    normalize_case = (
        str if spark.conf.get("spark.sql.caseSensitive") == "true" else str.lower
    )
    labels = {
        name: label
        for name, label in RESULT_LABELS.items()
        if normalize_case(label) != name
    }
    label_fields = [
        StructField(label, RESULT_SCHEMA[name].dataType)
        for name, label in labels.items()
    ]
    history_df = spark.read.schema(StructType([*RESULT_SCHEMA, *label_fields])).parquet(
        path
    )
    coalesce_exprs = {
        name: f"coalesce({name}, `{label}`) AS {name}" for name, label in labels.items()
    }
    return history_df.selectExpr(
        *(coalesce_exprs.get(name, name) for name in RESULT_SCHEMA.names)
    )


def preview_history(spark: SparkSession, path: str, num_rows: int = 20) -> DataFrame:
    """Return the first rows ordered by ticker and run, regardless of the file layout."""
    return read_history(spark, path).orderBy("ticker", "last_update").limit(num_rows)


def to_display_labels(results: DataFrame) -> DataFrame:
    """Rename result columns to their display labels."""
    return results.toDF(*(RESULT_LABELS.get(name, name) for name in results.columns))


def from_display_labels(labeled_df: DataFrame) -> DataFrame:
    """Rename display labels back to result column names."""
    label_to_name = {label: name for name, label in RESULT_LABELS.items()}
    return labeled_df.toDF(
        *(label_to_name.get(label, label) for label in labeled_df.columns)
    )


def conform_to_schema(batch_df: DataFrame) -> DataFrame:
    """Conform a stored batch of results to the result schema without recomputing anything.

    Columns are matched by name or display label. Missing columns, NaN and infinities become null,
    extra columns are dropped, and drifted numeric types are cast back.
    """
    renamed_df = from_display_labels(batch_df)
    dtypes = dict(renamed_df.dtypes)

    def build_cast_expr(field: StructField) -> str:
        expr = field.name if field.name in dtypes else "NULL"
        if dtypes.get(field.name) in ("float", "double"):
            expr = f"if(abs({expr}) < double('inf'), {expr}, NULL)"
        return f"CAST({expr} AS {field.dataType.simpleString()}) AS {field.name}"

    return renamed_df.selectExpr(*map(build_cast_expr, RESULT_SCHEMA))


def consolidate_history(
    spark: SparkSession, batch_paths: Iterable[str], path: str
) -> None:
    """Rewrite batches with schema drift into a new history at ``path``.

    Parquet schema merging fails when a column is an integer in one file and a double in another,
    so each batch is read with its own schema. A batch is a directory, file or glob pattern with a
    single schema.
    """
    batches = (
        conform_to_schema(spark.read.parquet(batch_path)) for batch_path in batch_paths
    )
    write_history(union_all(batches), path, mode="errorifexists")
