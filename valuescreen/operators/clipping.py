"""Iterative sigma clipping: remove outliers from each group until none remain.

Clipping only removes values from the two tails of a sorted group. Each Spark pass therefore sends
a task the tail values individually and summarises the middle as a single count, mean and variance.
The task iterates locally for as long as that summary suffices, usually until convergence. Only
groups whose bounds fall inside the summarised middle need another pass, over their remaining rows.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuescreen.operators.combining import union_all
from valuescreen.operators.ordered import OrderedGroups
from valuescreen.workspace import materialize

_CLIP_RESULT_SCHEMA = "value_count long, kept_count long, mean double, low double, high double, done boolean"


def sigma_clip(
    groups: OrderedGroups, sigmas: float = 3.0, end_values: int = 10_000
) -> DataFrame:
    """Sigma-clip the first order column; return ``value_count``, ``kept_count`` and ``mean`` per group.

    Each iteration removes all values more than ``sigmas`` sample standard deviations from the mean
    of the remaining values, and ``mean`` covers only the values kept. No task receives more than
    ``2 * end_values + 1`` rows of a group.
    """
    if sigmas < 1:
        raise ValueError(
            "clipping at less than one standard deviation can empty a group"
        )
    keys = groups.keys
    value_col = F.col(groups.order[0])
    schema = f"{groups.rows.select(*keys).schema.toDDL()}, {_CLIP_RESULT_SCHEMA}"
    remaining, pass_results = groups, []
    while True:
        buckets = _bucket_values(remaining, end_values).groupBy(*keys)
        pass_results.append(
            materialize(
                buckets.applyInPandas(_make_clip_fn(keys, sigmas), schema), "clipped"
            )
        )
        unconverged_df = pass_results[-1].where("NOT done").select(*keys, "low", "high")
        if unconverged_df.isEmpty():
            break
        within_bounds = value_col.between(F.col("low"), F.col("high"))
        remaining = groups.with_group_values(unconverged_df).where(within_bounds)
    return (
        union_all(pass_results)
        .groupBy(*keys)
        .agg(
            F.max("value_count").alias("value_count"),
            F.min("kept_count").alias("kept_count"),
            F.max_by("mean", "done").alias("mean"),
        )
    )


def _bucket_values(groups: OrderedGroups, end_values: int) -> DataFrame:
    """Aggregate each group into one bucket per tail value and one bucket for all other values."""
    value_col = groups.order[0]
    is_tail = F.expr(f"least(position, group_size + 1 - position) <= {end_values}")
    return (
        groups.numbered()
        .rows.groupBy(*groups.keys, F.when(is_tail, F.col("position")).alias("cell"))
        .agg(
            F.count("*").alias("weight"),
            F.avg(value_col).alias("centre"),
            F.var_pop(value_col).alias("variance"),
            F.min(value_col).alias("low"),
            F.max(value_col).alias("high"),
        )
    )


def _make_clip_fn(
    keys: Sequence[str], sigmas: float
) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def clip_group(pdf: pd.DataFrame) -> pd.DataFrame:
        buckets = pdf.sort_values("low")[
            ["weight", "centre", "variance", "low", "high"]
        ].to_numpy()
        while True:
            weights, means, variances, lows, highs = buckets.T
            count = weights.sum()
            low = lows.min()
            high = highs.max()
            mean = np.average(means, weights=weights)
            if low < high:
                threshold = sigmas * np.sqrt(
                    weights @ (variances + (means - mean) ** 2) / (count - 1)
                )
                low = max(low, mean - threshold)
                high = min(high, mean + threshold)
            within_bounds = (lows >= low) & (highs <= high)
            straddles_bound = ~within_bounds & (highs >= low) & (lows <= high)
            if within_bounds.all() or straddles_bound.any():
                break
            buckets = buckets[within_bounds]
        return pdf.iloc[:1][list(keys)].assign(
            value_count=pdf["weight"].sum(),
            kept_count=int(count),
            mean=mean,
            low=low,
            high=high,
            done=within_bounds.all(),
        )

    return clip_group
