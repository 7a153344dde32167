"""Connected components using alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). It
never increases the edge count, and the number of iterations is logarithmic in a chain's length.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuescreen.operators.combining import salted_join
from valuescreen.workspace import materialize


def connected_components(links_df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map every linked ``node`` to its ``root``, the smallest node in its component.

    Roots are omitted from the result, so callers should treat a missing node as its own root.
    """
    edges_df = links_df.select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("peer"),
    )
    edges_df = materialize(edges_df.where("node <> peer").distinct(), "edges")
    while not _has_converged(edges_df):
        edges_df = materialize(_large_star(edges_df), "edges")
        edges_df = materialize(_small_star(edges_df), "edges")
    return edges_df.withColumnRenamed("peer", "root")


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours_df = _get_min_neighbours(edges_df).withColumnRenamed("node", "peer")
    joined_df = salted_join(
        edges_df, min_neighbours_df, ["peer"], spread_by=["node"], how="left"
    )
    return joined_df.select(
        "node", F.coalesce("smallest", "peer").alias("peer")
    ).distinct()


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and all of its smaller neighbours to its minimum neighbour."""
    joined_df = salted_join(
        edges_df, _get_min_neighbours(edges_df), ["node"], spread_by=["peer"]
    )
    relinked_df = joined_df.selectExpr(
        "if(peer = smallest, node, peer) AS node", "smallest AS peer"
    )
    return relinked_df.distinct()


def _get_min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("peer").alias("smallest"))


def _has_converged(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, true, peer, false) AS (node, is_upper)"
    )
    node_status_df = endpoints_df.groupBy("node").agg(
        F.expr("bool_or(is_upper) AND count(*) > 1 AS unsettled")
    )
    return node_status_df.where("unsettled").isEmpty()
