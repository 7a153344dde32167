"""Approximate nearest neighbours in up to four dimensions, using shifted Z-order curves.

Points that are close in space are usually close on a space-filling curve, and those that one curve
separates tend to be close on a randomly shifted one (Zhang, Li and Jestes, "Efficient Parallel kNN
Joins for Large Data in MapReduce", EDBT 2012). Each curve is partitioned by rank into equal-sized
blocks, so dense regions and duplicate points cost no more than sparse regions.
"""

import random
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuescreen.operators.ordered import OrderedGroups
from valuescreen.operators.settings import explode_param_sets, get_param_columns

_MAX_AXES = 4
_GRID_STEPS = 2**15 - 1


def find_nearest_neighbours(
    points_df: DataFrame,
    id_col: str,
    axes: Sequence[str],
    extent: float,
    count: int,
    num_curves: int = 6,
    block_size: int = 512,
) -> DataFrame:
    """Return ``count`` neighbours per point as ``peer``, with rank ``place`` and exact ``distance``.

    Points are identified by the string column ``id_col``, and their coordinates must lie within
    ``extent`` of zero. Increasing ``num_curves`` or ``block_size`` improves recall. With fewer than
    two blocks of points the result is exact.
    """
    if len(axes) > _MAX_AXES or count >= block_size:
        raise ValueError(
            f"need at most {_MAX_AXES} axes, and blocks larger than the count"
        )
    ranked = OrderedGroups.of(
        _project_onto_z_curves(points_df, axes, extent, num_curves),
        ["curve"],
        ["z", id_col],
    ).numbered()
    # Merge a trailing partial block into the previous one so it can supply `count` neighbours.
    last_block_expr = f"greatest(group_size DIV {block_size} - 1, 0)"
    block_expr = f"least((position - 1) DIV {block_size}, {last_block_expr}) AS block"
    candidates_df = (
        ranked.rows.selectExpr("curve", block_expr, "position", id_col, *axes)
        .groupBy("curve", "block")
        .applyInPandas(
            _make_search_fn(id_col, axes, count),
            f"{id_col} string, peer string, distance double",
        )
    )
    top_k = F.slice(F.sort_array(F.collect_set(F.struct("distance", "peer"))), 1, count)
    return (
        candidates_df.groupBy(id_col)
        .agg(top_k.alias("best"))
        .select(id_col, F.posexplode("best"))
        .select(id_col, (F.col("pos") + 1).alias("place"), "col.peer", "col.distance")
    )


def _project_onto_z_curves(
    points_df: DataFrame, axes: Sequence[str], extent: float, num_curves: int
) -> DataFrame:
    """Return one row per point and ``curve``, with the point's Z-order value ``z``."""
    rng = random.Random(0)
    shifts = [
        {axis: rng.uniform(extent, 3 * extent) for axis in axes}
        for _ in range(num_curves)
    ]
    z = F.lit(0)
    for bit_offset, (axis, shift) in enumerate(get_param_columns(shifts).items()):
        grid_index = F.floor((F.col(axis) + shift) / (4 * extent) * _GRID_STEPS)
        # Interleave bits: parsing binary digits as hex leaves gaps for the other three axes.
        z += F.shiftleft(F.conv(F.bin(grid_index), 16, 10).cast("bigint"), bit_offset)
    return (
        explode_param_sets(points_df, shifts)
        .withColumn("z", z)
        .withColumnRenamed("setting_no", "curve")
    )


def _make_search_fn(
    id_col: str, axes: Sequence[str], count: int
) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def search_block(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("position")
        ids = pdf[id_col].to_numpy()
        k = min(count, len(pdf) - 1)
        sq_distances = sum(
            np.subtract.outer(coords, coords) ** 2
            for coords in pdf[list(axes)].to_numpy().T
        )
        np.fill_diagonal(sq_distances, np.inf)
        nearest_idx = np.argpartition(sq_distances, k, axis=1)[:, :k]
        return pd.DataFrame(
            {
                id_col: np.repeat(ids, k),
                "peer": ids[nearest_idx].ravel(),
                "distance": np.sqrt(
                    np.take_along_axis(sq_distances, nearest_idx, axis=1)
                ).ravel(),
            }
        )

    return search_block
