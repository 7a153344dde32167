"""Approximate nearest neighbour search on an inverted file (IVF) index with early pruning.

The scan is from Gao and Long, "High-Dimensional Approximate Nearest Neighbor Search: with Reliable
and Efficient Distance Comparison Operations" (SIGMOD 2023). After a random rotation, the first
dimensions are a random projection, so a partial distance estimates the full one. Distances are
accumulated one block of dimensions at a time, and a candidate is pruned once its estimate is
significantly above the distance of the current k-th neighbour.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from valuescreen.llm.arrays import (
    flatten_list_array,
    offsets_to_row_indices,
    concat_ranges,
    find_run_offsets,
)
from valuescreen.llm.frames import (
    ColumnBatch,
    map_batches,
    map_cogroups,
    map_groups,
    slices,
    stored,
)

BLOCK_DIMENSIONS = 16
CELL_VALUES = 1 << 18

_SIGNIFICANCE = 2.1
_MAX_WORKING_VALUES = 1 << 22
_CALIBRATION_QUERIES = 400
_ROUTED_QUERY_SCHEMA = (
    "list int, size long, query_id long, vector array<double>, radius double"
)
_MATCH_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class _IndexLayout:
    """The inverted list centroids, and the rotation about ``origin`` applied to indexed vectors."""

    centres: np.ndarray
    origin: np.ndarray
    rotation: np.ndarray

    def matrix(self, vectors: pa.Array) -> np.ndarray:
        return _to_matrix(vectors, len(self.origin))

    def blocks(self, matrix: np.ndarray) -> list[np.ndarray]:
        rotated = (matrix - self.origin) @ self.rotation
        starts = range(0, len(self.origin), BLOCK_DIMENSIONS)
        return [rotated[:, start : start + BLOCK_DIMENSIONS].copy() for start in starts]

    def distances(self, matrix: np.ndarray) -> np.ndarray:
        return _squared_distances(matrix - self.origin, self.centres)

    def slices(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return slices(batches, _MAX_WORKING_VALUES // len(self.centres), "vector")


@dataclass(frozen=True)
class VectorIndex:
    """An IVF index of all valid vectors, with each list split into ``cells`` of bounded size."""

    cells: DataFrame
    layout: Broadcast
    list_sizes: np.ndarray
    cell_rows: int
    probes: int

    def search(self, queries: DataFrame, k: int = 10, exact: bool = False) -> DataFrame:
        """Return each query's top ``k`` matches: ``query_id``, ``rank``, ``vec_id`` and ``score``.

        Queries have the same schema as the indexed rows and must not exceed the index's dimension.
        ``score`` is the double-precision Euclidean distance between the original vectors, with ties
        broken by the smaller id. A query never matches its own id, and matches all other rows if
        there are fewer than ``k``. With ``exact``, all lists are scanned and no possible neighbour
        is pruned.

        The first pass scans the nearest lists and sets the pruning radius for the remaining ones.
        """
        queries = stored(
            _get_valid_vectors(queries).withColumnRenamed("vec_id", "query_id"),
            "queries",
        )
        probes = len(self.list_sizes) if exact else self.probes
        route = partial(_route_queries, self.layout, self.list_sizes, probes, k)
        scan = partial(_scan_cell, self.layout, k, math.inf if exact else _SIGNIFICANCE)

        def scan_lists(query_df: DataFrame, nearest_lists: bool) -> DataFrame:
            routed = map_batches(
                query_df, partial(route, nearest_lists), _ROUTED_QUERY_SCHEMA
            )
            return map_cogroups(
                *self._meet(routed), ["list", "cell", "group"], scan, _MATCH_SCHEMA
            )

        first_pass = scan_lists(
            queries.withColumn("radius", F.lit(math.inf)), nearest_lists=True
        )
        first_pass = stored(_rank_top_k(first_pass, k), "nearest").drop("rank")
        radii = first_pass.groupBy("query_id").agg(F.max("score").alias("radius"))
        second_pass = scan_lists(queries.join(radii, "query_id"), nearest_lists=False)
        return _rank_top_k(first_pass.union(second_pass), k)

    def recall(self, queries: DataFrame, k: int = 10) -> float:
        """Return the recall@k of ``search``, using an exact search as the ground truth."""
        retrieved = self.search(queries, k).select(
            "query_id", "vec_id", F.lit(1).alias("hit")
        )
        ground_truth = self.search(queries, k, exact=True).join(
            retrieved, ["query_id", "vec_id"], "left"
        )
        hits, total = ground_truth.agg(F.count("hit"), F.count("*")).first()
        return hits / total if total else 1.0

    def _meet(self, routed: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Salt each list's queries into bounded groups and pair each group with all its cells."""
        num_groups = F.ceil(F.count("*") / self.cell_rows).alias("groups")
        group_counts = F.broadcast(
            stored(routed.groupBy("list").agg(num_groups), "demand")
        )
        group_ids = F.expr("explode(sequence(0L, groups - 1))")
        cells = self.cells.join(group_counts, "list").withColumn("group", group_ids)
        queries = routed.join(group_counts, "list").selectExpr(
            "*",
            "pmod(xxhash64(query_id), groups) AS group",
            f"explode(sequence(0, int(ceil(size / {self.cell_rows})) - 1)) AS cell",
        )
        return cells.drop("groups"), queries.drop("groups", "size")


def build_index(
    embeddings: DataFrame,
    target_recall: float = 0.97,
    sample_values: int = 1 << 20,
    cell_values: int = CELL_VALUES,
) -> VectorIndex:
    """Build an IVF index from the ``vec_id`` and ``embedding`` columns.

    Centroids are trained on half of a sample of about ``sample_values`` vector components. The
    held-out half calibrates the number of probes needed to reach ``target_recall`` at k=10. The
    sample size bounds the number of lists, and therefore the size of all broadcast data.

    Rows are dropped if their id is null, or their vector is null, zero or has a null or non-finite
    component. Rows are deduplicated by id, keeping the lexicographically smallest vector. Shorter
    vectors are zero-padded. An empty index returns no matches.
    """
    vectors = stored(_get_valid_vectors(embeddings), "vectors")
    num_rows, dim = vectors.agg(
        F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(1))
    ).first()
    is_sampled = F.pmod(F.xxhash64("vec_id"), F.lit(max(num_rows, 1))) < max(
        sample_values // dim, 64
    )
    sample = _to_matrix(vectors.where(is_sampled).toArrow()["vector"], dim)
    layout, probes = _fit_layout(sample, num_rows, target_recall)
    layout_bc = embeddings.sparkSession.sparkContext.broadcast(layout)

    def assign_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for batch in layout_bc.value.slices(batches):
            nearest = layout_bc.value.distances(
                layout_bc.value.matrix(batch["vector"])
            ).argmin(axis=1)
            yield {
                "list": nearest,
                "vec_id": batch["vec_id"],
                "vector": batch["vector"],
            }

    assigned = map_batches(
        vectors, assign_lists, "list int, vec_id long, vector array<double>"
    )
    assigned = stored(assigned, "listed-vectors")
    sizes = stored(assigned.groupBy("list").count(), "list-sizes")
    cell_rows = max(cell_values // dim, 1)
    cell = F.pmod(F.xxhash64("vec_id"), F.ceil(F.col("count") / cell_rows)).cast("int")
    bucketed = assigned.join(F.broadcast(sizes), "list").withColumn("cell", cell)
    cell_schema = (
        "list int, cell int, vec_ids binary, blocks array<binary>, vectors binary"
    )
    cells = map_groups(
        bucketed, ["list", "cell"], partial(_pack_cell, layout_bc), cell_schema
    )
    size_by_list = dict(sizes.collect())
    list_sizes = np.array(
        [size_by_list.get(list_id, 0) for list_id in range(len(layout.centres))]
    )
    return VectorIndex(stored(cells, "cells"), layout_bc, list_sizes, cell_rows, probes)


def _get_valid_vectors(embeddings: DataFrame) -> DataFrame:
    vectors = embeddings.selectExpr(
        "CAST(vec_id AS long) AS vec_id", "CAST(embedding AS array<double>) AS vector"
    )
    is_finite = "forall(vector, x -> abs(x) < double('inf'))"
    valid_df = vectors.where(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(vector, x -> x <> 0)"
    )
    return valid_df.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _fit_layout(
    sample: np.ndarray, num_rows: int, target_recall: float
) -> tuple[_IndexLayout, int]:
    """Fit centroids with Lloyd's k-means, draw a random rotation and calibrate the probe count."""
    rng = np.random.default_rng(0)
    dim = sample.shape[1]
    sample = (
        rng.permutation(np.unique(sample, axis=0))
        if len(sample)
        else np.zeros((1, dim))
    )
    origin = np.median(sample, axis=0)
    train = sample[::2] - origin
    holdout = sample[1::2] - origin
    centroids = train[: max(min(math.isqrt(num_rows), len(train) // 8), 1)].copy()
    for _ in range(10):
        nearest = _squared_distances(train, centroids).argmin(axis=1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, train)
        non_empty, counts = np.unique(nearest, return_counts=True)
        centroids[non_empty] = sums[non_empty] / counts[:, None]
    layout = _IndexLayout(
        centroids, origin, np.linalg.qr(rng.standard_normal((dim, dim)))[0]
    )
    if len(holdout) < 2:
        return layout, len(centroids)
    centroid_dists = _squared_distances(holdout, centroids)
    neighbours = _squared_distances(holdout[:_CALIBRATION_QUERIES], holdout).argsort(
        axis=1
    )[:, 1:11]
    list_ranks = centroid_dists[:_CALIBRATION_QUERIES].argsort(axis=1).argsort(axis=1)
    required_ranks = np.take_along_axis(
        list_ranks, centroid_dists.argmin(axis=1)[neighbours], axis=1
    )
    return layout, int(np.quantile(required_ranks, target_recall, method="higher")) + 1


def _pack_cell(layout: Broadcast, members: pa.Table) -> ColumnBatch:
    matrix = layout.value.matrix(members["vector"])
    return {
        "list": members["list"][:1],
        "cell": members["cell"][:1],
        "vec_ids": [members["vec_id"].to_numpy().tobytes()],
        "blocks": [[block.tobytes() for block in layout.value.blocks(matrix)]],
        "vectors": [matrix.tobytes()],
    }


def _route_queries(
    layout: Broadcast,
    sizes: np.ndarray,
    probes: int,
    k: int,
    nearest_lists: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[ColumnBatch]:
    """Route queries to their nearest lists (over k rows in total) or to their remaining probes."""
    if not sizes.any():
        return
    for batch in layout.value.slices(batches):
        # Compute distances per query so they are bit-identical and both passes rank lists the same.
        points = layout.value.matrix(batch["vector"]) - layout.value.origin
        distances = [
            ((layout.value.centres - point) ** 2).sum(axis=1) for point in points
        ]
        order = np.argsort(distances, axis=1, kind="stable")
        rank = np.arange(len(sizes))
        is_nearest = (rank < probes / 8) | (
            sizes[order].cumsum(axis=1) - sizes[order] <= k
        )
        is_probed = is_nearest if nearest_lists else ~is_nearest & (rank < probes)
        rows, ranks = np.nonzero(is_probed & (sizes[order] > 0))
        list_ids = order[rows, ranks]
        routed = batch.take(rows)
        yield dict(zip(routed.column_names, routed.columns)) | {
            "list": list_ids,
            "size": sizes[list_ids],
        }


def _scan_cell(
    layout: Broadcast, k: int, significance: float, cell: pa.Table, queries: pa.Table
) -> Iterator[ColumnBatch]:
    """Yield up to k nearest neighbours per query from one cell, within the query's radius."""
    if not len(cell):
        return
    packed = cell.to_pylist()[0]
    vec_ids = np.frombuffer(packed["vec_ids"], np.int64)
    vectors = np.frombuffer(packed["vectors"]).reshape(len(vec_ids), -1)
    blocks = [
        np.frombuffer(block).reshape(len(vec_ids), -1) for block in packed["blocks"]
    ]
    for batch in queries.to_batches(max(_MAX_WORKING_VALUES // vectors.size, 1)):
        query_ids = batch["query_id"].to_numpy()
        points = layout.value.matrix(batch["vector"])
        radii = batch["radius"].to_numpy()
        query_idx, vec_idx = prune_candidates(
            layout.value.blocks(points), blocks, radii, significance
        )
        not_self = query_ids[query_idx] != vec_ids[vec_idx]
        query_idx = query_idx[not_self]
        vec_idx = vec_idx[not_self]
        scores = np.sqrt(((points[query_idx] - vectors[vec_idx]) ** 2).sum(axis=1))
        order = np.lexsort([vec_ids[vec_idx], scores, query_idx])
        top_k = order[concat_ranges(0, np.diff(find_run_offsets(query_idx[order]))) < k]
        query_idx = query_idx[top_k]
        vec_idx = vec_idx[top_k]
        yield {
            "query_id": query_ids[query_idx],
            "vec_id": vec_ids[vec_idx],
            "score": scores[top_k],
        }


def prune_candidates(
    queries: list[np.ndarray],
    candidates: list[np.ndarray],
    radii: np.ndarray,
    significance: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return (query, candidate) indices of the pairs that pass the distance test at every block."""
    cum_dims = np.cumsum([block.shape[1] for block in queries])
    ratios = np.minimum(
        cum_dims / cum_dims[-1] * (1 + significance / np.sqrt(cum_dims)) ** 2, 1
    )
    # Allow for rounding error in the rotation so that candidates exactly at the radius are kept.
    thresholds = radii**2 + 1e-12 * (
        radii**2 + sum((block**2).sum(axis=1) for block in queries)
    )
    partial_sums = _squared_distances(queries[0], candidates[0])
    query_idx, vec_idx = np.nonzero(partial_sums <= ratios[0] * thresholds[:, None])
    partial_sums = partial_sums[query_idx, vec_idx]
    for query_block, candidate_block, ratio in zip(
        queries[1:], candidates[1:], ratios[1:]
    ):
        differences = query_block[query_idx] - candidate_block[vec_idx]
        partial_sums += np.einsum("ij,ij->i", differences, differences)
        keep = partial_sums <= ratio * thresholds[query_idx]
        query_idx = query_idx[keep]
        vec_idx = vec_idx[keep]
        partial_sums = partial_sums[keep]
    return query_idx, vec_idx


def _rank_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    values, offsets = flatten_list_array(vectors)
    if np.diff(offsets).max(initial=0) > dim:
        raise ValueError(f"a query has more than the {dim} dimensions of the index")
    matrix = np.zeros((len(offsets) - 1, dim))
    matrix[offsets_to_row_indices(offsets), concat_ranges(0, np.diff(offsets))] = values
    return matrix


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left**2).sum(axis=1)[:, None] - 2 * left @ right.T + (right**2).sum(axis=1)
