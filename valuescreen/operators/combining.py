"""Union and join helpers."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_PER_SALT = 2000
MAX_SALTS = 4096
MAX_HOT_KEYS = 10_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def join_all(dfs: Iterable[DataFrame], key: str, how: str) -> DataFrame:
    """Join DataFrames that each have one row per key, from left to right."""
    return reduce(lambda left, right: left.join(right, key, how), dfs)


def salted_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Join ``skewed_df`` to a ``lookup_df`` with few rows per key, salting the hot keys.

    The rows of each hot key are distributed across salts by the hash of ``spread_by``, and only
    the lookup rows for those keys are replicated. Adaptive query execution is not enough here: it
    skips skew handling when one side comes directly from an aggregation on the join key.

    The hot keys are broadcast, so only the ``MAX_HOT_KEYS`` most frequent are salted. Any key past
    that limit has less than ``1 / MAX_HOT_KEYS`` of the rows and is joined in full, unsalted.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"a salted join is inner or left, not {how}")
    hot_keys_df = F.broadcast(
        skewed_df.groupBy(*keys)
        .count()
        .where(F.col("count") > rows_per_salt)
        .orderBy(F.desc("count"), *keys)
        .limit(MAX_HOT_KEYS)
        .selectExpr(
            *keys, f"least(ceil(count / {rows_per_salt}), {MAX_SALTS}) AS _salts"
        )
    )
    num_salts = F.coalesce("_salts", F.lit(1))
    salted_df = skewed_df.join(hot_keys_df, list(keys), "left").withColumn(
        "_salt", F.pmod(F.xxhash64(*spread_by), num_salts)
    )
    replicated_df = lookup_df.join(hot_keys_df, list(keys), "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        salted_df.drop("_salts")
        .join(replicated_df.drop("_salts"), [*keys, "_salt"], how)
        .drop("_salt")
    )
