"""Select the latest, earliest or top N rows per key.

Each task reduces its own rows before the shuffle, so a hot key shuffles only a few rows per task.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TIME_BOUND_SLOTS = 1 << 20


def get_max_per_key(
    df: DataFrame, keys: Sequence[str], exprs: Mapping[str, Column]
) -> DataFrame:
    """Return one row per key with the maximum non-null value of each named expression."""
    return df.groupBy(*keys).agg(
        *(F.max(expr).alias(name) for name, expr in exprs.items())
    )


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key by ``order_by``; its nulls are not filled from other rows."""
    return _pick_row_per_key(df, keys, order_by, F.max_by)


def get_earliest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key by ``order_by``."""
    return _pick_row_per_key(df, keys, order_by, F.min_by)


def prefilter_latest_candidates(
    df: DataFrame,
    key: str,
    time_col: str,
    subset_filters: Sequence[Column] = (),
    bounds: int = TIME_BOUND_SLOTS,
) -> DataFrame:
    """Drop rows too old to be the latest for their key, without sorting or shuffling the rows.

    With ``subset_filters``, the latest rows matching each condition are kept instead. Ties and rows
    with a null timestamp are always kept. At most ``bounds`` timestamps are broadcast: keys are
    hashed into buckets and each bucket uses its earliest bound, so a collision can only leave extra
    rows for the exact deduplication that follows.
    """
    timestamps = [
        F.when(condition, F.col(time_col)) for condition in subset_filters
    ] or [F.col(time_col)]
    bucket = F.pmod(F.xxhash64(key), F.lit(bounds))
    lower_bounds_df = (
        df.groupBy(key)
        .agg(F.array_min(F.array(*map(F.max, timestamps))).alias("_bound"))
        .groupBy(bucket.alias("_slot"))
        .agg(F.min("_bound").alias("_bound"))
    )
    is_stale = (bucket == F.col("_slot")) & (F.col(time_col) < F.col("_bound"))
    return df.join(F.broadcast(lower_bounds_df), is_stale, "left_anti")


def get_top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key by ``order_by``, with a 1-based row number in ``place``."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).where(F.col("place") <= n)


def _pick_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_fn
) -> DataFrame:
    row_struct = F.struct(*(name for name in df.columns if name not in keys))
    return (
        df.groupBy(*keys)
        .agg(agg_fn(row_struct, F.struct(*order_by)).alias("row"))
        .select(*keys, "row.*")
    )
