"""Near-duplicate detection using a distributed chosen-path similarity join.

1. A single scan computes a digest of each document's shingle set and the nodes it reaches in the
   top levels of each tree. Identical sets are deduplicated to one representative.
2. Each node whose members are not yet all connected is shuffled to a task with its members' texts.
   The task descends the tree and verifies candidate pairs on the full sets. It emits only
   spanning edges.
3. A node too large for one task is split into chunks. If the members outside its largest component
   fit in one chunk, that chunk is compared with every other and the node is resolved. Otherwise
   each chunk is self-joined, which connects large groups of near-duplicates, and the node branches
   further in the next round.
4. Oversized nodes that still share most of their members are a cluster of documents just below the
   similarity threshold, which branching would only replicate. Their unconnected chunks are compared
   pairwise instead, as are those of any node remaining in the last round, so no node is skipped.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from valuescreen.llm.arrays import (
    flatten_list_array,
    to_list_array,
    splitmix64,
    offsets_to_row_indices,
)
from valuescreen.llm.chosen_path import (
    NUM_MINHASHES,
    LocalSimilarityJoin,
    ShingleSets,
    SimilarityConfig,
    find_shared_nodes,
)
from valuescreen.llm.frames import (
    ColumnBatch,
    join_as_struct,
    map_batches,
    map_groups,
    get_shuffle_partitions,
    slices,
    stored,
    text_as_bytes,
    unique_column_name,
)
from valuescreen.llm.words import to_binary_array
from valuescreen.operators.combining import salted_join
from valuescreen.operators.components import connected_components

CHUNK_SHINGLES = 1 << 20

_TOP_LEVELS = 4
_LEVELS_PER_ROUND = 2
_ROUNDS = 6
_LARGE_CLUSTER_NODES = 3


def near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    chunk_shingles: int = CHUNK_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest ID in the document's connected component of near-duplicates,
    and ``kept`` marks the document with that ID. ``chunk_shingles`` bounds how much of one node a
    task holds.

    A null or blank text has no shingles and matches nothing. Rows that share an ID are treated as
    one document with the union of their edges. A row with a null ID is kept and has no component.
    """
    texts = docs.select(F.col("doc_id").cast("long"), text_as_bytes())
    schema = "doc_id long, n_shingles long, digest binary, nodes array<long>"
    sketches = stored(
        map_batches(texts, partial(_compute_sketches, similarity), schema), "sketches"
    )
    valid_sketches = sketches.where("doc_id IS NOT NULL AND n_shingles > 0")
    distinct_sets = valid_sketches.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"),
        F.count("*").alias("copies"),
        (F.first("n_shingles") + NUM_MINHASHES).alias("weight"),
        F.first("nodes").alias("nodes"),
    )
    distinct_sets = stored(
        distinct_sets.withColumn("label", F.col("doc_id")), "distinct-sets"
    )
    duplicated_sets = distinct_sets.where("copies > 1").select("digest", "label")
    exact_duplicates = salted_join(
        valid_sketches.select("doc_id", "digest"),
        duplicated_sets,
        ["digest"],
        ["doc_id"],
    )
    edges = exact_duplicates.selectExpr("doc_id AS node", "label AS root")
    roots = _run_join_rounds(texts, distinct_sets, edges, similarity, chunk_shingles)
    return sketches.join(roots, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("root", "doc_id").alias("component_id"),
        F.col("root").isNull().alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per group found by ``near_duplicate_groups``, with its columns unchanged.

    If several rows share the kept ID, the one whose text sorts first is retained. All rows with a
    null ID are retained.
    """
    duplicate_ids = (
        near_duplicate_groups(docs, similarity).where("NOT kept").select("doc_id")
    )
    docs_with_id = docs.where(F.col("doc_id").isNotNull())
    joined, struct_col = join_as_struct(
        docs_with_id, {"doc_id": F.col("doc_id")}, duplicate_ids
    )
    rank_col = unique_column_name(joined, "place")
    ranked = joined.where(F.col(struct_col).isNull()).withColumn(
        rank_col, F.row_number().over(Window.partitionBy("doc_id").orderBy("text"))
    )
    deduplicated = ranked.where(F.col(rank_col) == 1).drop(struct_col, rank_col)
    return deduplicated.union(docs.where(F.col("doc_id").isNull()))


def _run_join_rounds(
    texts: DataFrame,
    frontier: DataFrame,
    roots: DataFrame,
    similarity: SimilarityConfig,
    chunk_shingles: int,
) -> DataFrame:
    """Add edges found below the frontier's ``nodes`` to ``roots``; return connected components."""
    for round_index in range(_ROUNDS):
        bundles = _assign_bundles(frontier, round_index, chunk_shingles).join(
            texts, "doc_id"
        )
        schema = "doc_id long, root long, weight long, nodes array<long>"
        joined = map_groups(
            bundles, ["bundle"], partial(_join_bundle, similarity), schema
        )
        joined = stored(joined, "links")
        edges = joined.selectExpr("doc_id AS node", "root").unionByName(roots)
        roots = connected_components(edges, "node", "root")
        unresolved = joined.where(F.size("nodes") > 0)
        if unresolved.isEmpty():
            break
        frontier = (
            unresolved.groupBy("doc_id")
            .agg(
                F.max("weight").alias("weight"),
                F.flatten(F.collect_list("nodes")).alias("nodes"),
            )
            .join(roots, F.col("doc_id") == F.col("node"), "left")
            .select(
                "doc_id", "weight", "nodes", F.coalesce("root", "doc_id").alias("label")
            )
        )
        frontier = stored(frontier, "frontier")
        texts = stored(texts.join(frontier, "doc_id", "left_semi"), "crowded-texts")
    return roots


def _assign_bundles(
    frontier: DataFrame, round_index: int, chunk_shingles: int
) -> DataFrame:
    """Partition the members of unresolved nodes into tiles, and the tiles into per-task bundles.

    A tile is either two chunks of a node to compare, or one chunk of a node that will branch
    further. Nodes with the same pivot are co-located in a bundle, so a text is rarely shuffled
    twice. This limits skew because the pivot is one of the node's members, and each document
    belongs to a bounded number of nodes.
    """
    members = frontier.select(
        "doc_id", "label", "weight", F.explode("nodes").alias("node")
    )
    nodes = stored(
        _find_unresolved_nodes(members, round_index, chunk_shingles), "nodes"
    )
    total_load = (
        nodes.agg(F.sum(F.expr("weight * if(final, rest_chunks, 1)"))).first()[0] or 0
    )
    num_bundles = max(
        get_shuffle_partitions(frontier.sparkSession),
        math.ceil(total_load / chunk_shingles),
    )
    hash_expr = f"xxhash64(doc_id, pivot, {round_index})"
    chunk_expr = f"""CASE
        WHEN NOT final THEN pmod({hash_expr}, rest_chunks + leader_chunks)
        WHEN label = leader THEN rest_chunks + pmod({hash_expr}, leader_chunks)
        ELSE pmod({hash_expr}, rest_chunks) END"""
    partners_expr = """CASE
        WHEN NOT final THEN array(chunk)
        WHEN label = leader THEN sequence(0L, rest_chunks - 1)
        ELSE array_remove(sequence(0L, rest_chunks + leader_chunks - 1), chunk) END"""
    chunk_pair_expr = "least(chunk, partner), greatest(chunk, partner)"
    return (
        members.join(nodes.drop("weight"), "node")
        .withColumn("chunk", F.expr(chunk_expr))
        .withColumn("partner", F.explode(F.expr(partners_expr)))
        .withColumn(
            "bundle", F.expr(f"pmod(xxhash64(pivot, {chunk_pair_expr}), {num_bundles})")
        )
        .groupBy("doc_id", "label", "bundle")
        .agg(
            F.expr(f"collect_list(xxhash64(node, {chunk_pair_expr})) AS tiles"),
            F.expr("collect_list(if(final, NULL, node)) AS nodes"),
        )
    )


def _find_unresolved_nodes(
    members: DataFrame, round_index: int, chunk_shingles: int
) -> DataFrame:
    """Return multi-component nodes with their largest component and chunk counts.

    ``leader`` is the largest component by weight. ``leader_chunks`` and ``rest_chunks`` are the
    chunk counts for that component and for the remaining members.
    """
    aggregations = [F.sum("weight").alias("weight"), F.min("pivot").alias("pivot")]
    members = members.withColumn("pivot", F.xxhash64("doc_id"))
    if round_index:
        members = members.groupBy("node", "label").agg(*aggregations)
    nodes = members.groupBy("node").agg(
        F.expr("max_by(label, weight) AS leader"),
        F.expr(f"ceil(max(weight) / {chunk_shingles}) AS leader_chunks"),
        F.expr(f"ceil((sum(weight) - max(weight)) / {chunk_shingles}) AS rest_chunks"),
        *aggregations,
    )
    # The pivot is a MinHash of the members; matching chunk counts co-locate overlapping nodes.
    is_oversized = F.col("rest_chunks") > 1
    pivot_window = Window.partitionBy("pivot", is_oversized, F.col("leader_chunks") > 1)
    is_large_cluster = F.lit(round_index > 0) & (
        F.count("*").over(pivot_window) >= _LARGE_CLUSTER_NODES
    )
    chunk_counts = {
        name: F.max(name).over(pivot_window)
        for name in ("leader_chunks", "rest_chunks")
    }
    is_final = ~is_oversized | is_large_cluster | F.lit(round_index == _ROUNDS - 1)
    return nodes.where("rest_chunks > 0").withColumns(
        {"final": is_final, **chunk_counts}
    )


def _compute_sketches(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[ColumnBatch]:
    tree_roots = splitmix64(np.arange(similarity.trees, dtype=np.uint64))
    for batch in slices(batches):
        shingle_sets = ShingleSets.of(batch["text"], similarity.shingle_words)
        num_docs = len(batch)
        rows = np.repeat(np.arange(num_docs), len(tree_roots))
        rows, nodes = similarity.branch(
            shingle_sets.tokens, rows, np.tile(tree_roots, num_docs), _TOP_LEVELS
        )
        yield {
            "doc_id": batch["doc_id"],
            "n_shingles": shingle_sets.sizes(),
            "digest": to_binary_array(
                shingle_sets.digests().ravel(), 16 * np.arange(num_docs + 1)
            ),
            "nodes": _build_node_lists(rows, nodes, num_docs),
        }


def _join_bundle(similarity: SimilarityConfig, bundle: pa.Table) -> ColumnBatch:
    bundle = bundle.sort_by("doc_id")
    parts = [
        ShingleSets.of(batch["text"], similarity.shingle_words)
        for batch in slices(bundle.to_batches())
    ]
    shingles = [doc_shingles for part in parts for doc_shingles in part.shingles]
    shingle_sets = ShingleSets(
        shingles, np.concatenate([part.tokens for part in parts])
    )
    local_join = LocalSimilarityJoin(
        shingle_sets, bundle["label"].to_numpy(), similarity
    )
    tiles, offsets = flatten_list_array(bundle["tiles"])
    local_join.search(
        np.arange(len(bundle)),
        find_shared_nodes(offsets_to_row_indices(offsets), tiles.view(np.uint64)),
    )
    nodes, offsets = flatten_list_array(bundle["nodes"])
    rows, nodes = similarity.branch(
        shingle_sets.tokens,
        offsets_to_row_indices(offsets),
        nodes.view(np.uint64),
        _LEVELS_PER_ROUND,
    )
    return {
        "doc_id": bundle["doc_id"],
        "root": local_join.labels,
        "weight": shingle_sets.sizes() + NUM_MINHASHES,
        "nodes": _build_node_lists(rows, nodes, len(bundle)),
    }


def _build_node_lists(rows: np.ndarray, nodes: np.ndarray, count: int) -> pa.Array:
    return to_list_array(
        np.searchsorted(rows, np.arange(count + 1)), nodes.view(np.int64)
    )
