"""DataFrame helpers for running Arrow UDFs and adding results without affecting other columns."""

import os
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from valuescreen.llm.arrays import iter_bounded_slices, counts_to_offsets
from valuescreen.session import overridden
from valuescreen.workspace import materialize

SLICE_BYTES = 1 << 20

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

ColumnBatch = Mapping[str, np.ndarray | pa.Array | Sequence]


def text_as_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return (
        F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text")
    )


def text_as_valid_utf8() -> Column:
    """Return the ``text`` column with invalid UTF-8 replaced by U+FFFD, treating null as empty."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias(
        "text"
    )


def held_out() -> Column:
    """Flag the 20% of document IDs held out from all model training. Null IDs are never held out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def stored(df: DataFrame, label: str) -> DataFrame:
    """Materialise a DataFrame in shared scratch storage and clean up its upstream shuffle files."""
    with overridden(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df, label)


def compute_frequency_cutoffs(
    counts: DataFrame, group_cols: Sequence[str], limit: int
) -> DataFrame:
    """Return each group's ``total`` count and the lowest ``cut`` that keeps at most ``limit`` rows.

    The cutoff is null if more than ``limit`` rows tie for the highest ``count``. Only a histogram
    of the counts is sorted, not the input rows.
    """
    count_desc_window = Window.partitionBy(*group_cols).orderBy(F.desc("count"))
    return (
        counts.groupBy(*group_cols, "count")
        .agg(F.count("*").alias("rows"))
        .withColumn("admitted", F.sum("rows").over(count_desc_window))
        .groupBy(*group_cols)
        .agg(
            F.min(F.when(F.col("admitted") <= limit, F.col("count"))).alias("cut"),
            F.sum(F.col("count") * F.col("rows")).alias("total"),
        )
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def slices(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with at most ``limit`` bytes in ``column``, or one oversized row."""
    for batch in batches:
        yield from (
            batch[row_slice] for row_slice in _iter_row_slices(batch[column], limit)
        )


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[ColumnBatch]],
    schema_ddl: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields the columns of ``schema_ddl`` by name."""
    schema, arrow_schema = _prepare_arrow_udf(df.sparkSession, schema_ddl)

    def wrapper(batches):
        return (_to_record_batch(result, arrow_schema) for result in func(batches))

    return df.mapInArrow(_copy_function_name(func, wrapper), schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], ColumnBatch],
    schema_ddl: str,
) -> DataFrame:
    """Run ``applyInArrow`` with a function that returns the columns of ``schema_ddl`` by name."""
    schema, arrow_schema = _prepare_arrow_udf(df.sparkSession, schema_ddl)

    def wrapper(group):
        return pa.table(_to_record_batch(func(group), arrow_schema))

    return df.groupBy(*keys).applyInArrow(_copy_function_name(func, wrapper), schema)


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table, pa.Table], Iterable[ColumnBatch]],
    schema_ddl: str,
) -> DataFrame:
    """Run cogrouped ``applyInArrow`` with a function that yields the output columns by name."""
    schema, arrow_schema = _prepare_arrow_udf(left.sparkSession, schema_ddl)

    def wrapper(left_rows, right_rows):
        batches = [
            _to_record_batch(result, arrow_schema)
            for result in func(left_rows, right_rows)
        ]
        return pa.Table.from_batches(batches, arrow_schema)

    grouped = left.groupBy(*keys).cogroup(right.groupBy(*keys))
    return grouped.applyInArrow(_copy_function_name(func, wrapper), schema)


def with_computed_columns(
    df: DataFrame,
    inputs: Sequence[Column],
    func: Callable[..., ColumnBatch],
    schema_ddl: str,
    limit: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns of ``schema_ddl``, computed by ``func`` from Arrow arrays of ``inputs``.

    ``func`` must return one row per input row. It is called on slices in which the first input has
    at most ``limit`` bytes or elements.
    """
    schema, arrow_schema = _prepare_arrow_udf(df.sparkSession, schema_ddl)

    def wrapper(*arrays: pa.Array) -> pa.Array:
        batches = [
            _to_record_batch(
                func(*(array[row_slice] for array in arrays)), arrow_schema
            )
            for row_slice in _iter_row_slices(arrays[0], limit)
        ]
        # Python workers are reused, so Arrow would otherwise retain its peak memory in the next job.
        pa.default_memory_pool().release_unused()
        return pa.concat_batches(batches).to_struct_array()

    # Mark the UDF nondeterministic so Catalyst does not duplicate it in every filter on its results.
    udf = F.arrow_udf(_copy_function_name(func, wrapper), schema).asNondeterministic()
    struct_col = unique_column_name(df, "computed")
    return flatten_struct(df.withColumn(struct_col, udf(*inputs)), struct_col)


def join_as_struct(
    df: DataFrame, join_keys: Mapping[str, Column], results: DataFrame
) -> tuple[DataFrame, str]:
    """Left-join ``results`` as one struct column. Return the DataFrame and that column's unique name.

    ``join_keys`` maps columns of ``results`` to the expressions over ``df`` that they must equal.
    """
    struct_col = unique_column_name(df, "joined")
    key_cols = {name: unique_column_name(df, f"key_{name}") for name in join_keys}
    keyed = df.withColumns({key_cols[name]: key for name, key in join_keys.items()})
    conditions = [
        F.col(key_col) == F.col(struct_col)[name] for name, key_col in key_cols.items()
    ]
    joined = keyed.join(
        results.select(F.struct("*").alias(struct_col)), conditions, "left"
    )
    return joined.drop(*key_cols.values()), struct_col


def flatten_struct(
    df: DataFrame, struct_col: str, fields: Sequence[str] | None = None
) -> DataFrame:
    """Replace a struct column with top-level columns for ``fields`` (all fields by default)."""
    fields = fields or df.schema[struct_col].dataType.names
    return df.withColumns({name: F.col(struct_col)[name] for name in fields}).drop(
        struct_col
    )


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a column name that does not collide with an existing column in any letter case."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def _iter_row_slices(values: pa.Array, limit: int) -> Iterator[slice]:
    length_func = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return iter_bounded_slices(
        counts_to_offsets(length_func(values).fill_null(0).to_numpy()), limit
    )


def _to_record_batch(columns: ColumnBatch, schema: pa.Schema) -> pa.RecordBatch:
    def to_array(values, data_type: pa.DataType) -> pa.Array:
        if isinstance(values, pa.ChunkedArray):
            values = values.combine_chunks()
        return (
            values.cast(data_type)
            if isinstance(values, pa.Array)
            else pa.array(values, data_type)
        )

    return pa.record_batch(
        [to_array(columns[field.name], field.type) for field in schema], schema
    )


def _copy_function_name(wrapped: Callable, wrapper: Callable) -> Callable:
    """Copy the wrapped function's name to the wrapper so that it appears in query plans."""
    wrapper.__name__ = getattr(wrapped, "func", wrapped).__name__
    return wrapper


def _prepare_arrow_udf(
    spark: SparkSession, schema_ddl: str
) -> tuple[StructType, pa.Schema]:
    """Parse a DDL string into Spark and Arrow schemas.

    In local mode, also add the repository root to the workers' ``PYTHONPATH`` so that they can
    import the package without it being installed.
    """
    sc = spark.sparkContext
    if sc.master.startswith("local"):
        existing_paths = sc.environment.get("PYTHONPATH", "").split(os.pathsep)
        paths = dict.fromkeys(
            [*filter(None, existing_paths), str(Path(__file__).resolve().parents[2])]
        )
        sc.environment["PYTHONPATH"] = os.pathsep.join(paths)
    schema = StructType.fromDDL(schema_ddl)
    use_large_types = (
        spark.conf.get("spark.sql.execution.arrow.useLargeVarTypes") == "true"
    )
    return schema, to_arrow_schema(schema, prefers_large_types=use_large_types)
