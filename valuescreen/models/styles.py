"""Cluster companies and find their nearest peers in a feature space of valuation styles."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuescreen.analytics.quotes import get_latest_quotes, filter_priced_quotes
from valuescreen.functions.numbers import clamp
from valuescreen.operators.neighbours import find_nearest_neighbours
from valuescreen.workspace import materialize

# Each axis is scaled so that a typical company is near 1, and is clipped to +/- AXIS_EXTENT.
STYLE_AXES = {
    "earnings_yield": "20 * trailing_eps / current_price",
    "book_multiple": "price_to_book / 2",
    "income": "50 * zeroifnull(dividend_yield)",
    "profitability": "10 * return_on_equity",
}
AXIS_EXTENT = 5.0

_REQUIRED_COLUMNS = (
    "current_price",
    "trailing_eps",
    "price_to_book",
    "return_on_equity",
)


def compute_style_coordinates(quotes: DataFrame) -> DataFrame:
    """Return style coordinates for each ticker whose latest quote has all required values."""
    complete_quotes = filter_priced_quotes(
        get_latest_quotes(quotes, "dividend_yield", *_REQUIRED_COLUMNS)
    ).dropna(subset=_REQUIRED_COLUMNS)
    axes = (
        clamp(F.expr(formula), -AXIS_EXTENT, AXIS_EXTENT).alias(axis)
        for axis, formula in STYLE_AXES.items()
    )
    return complete_quotes.select("ticker", *axes)


def find_nearest_peers(quotes: DataFrame, k: int = 5) -> DataFrame:
    """Return each company's ``k`` nearest peers. A few percent of matches may be approximate."""
    return find_nearest_neighbours(
        compute_style_coordinates(quotes), "ticker", list(STYLE_AXES), AXIS_EXTENT, k
    )


def cluster_styles(
    quotes: DataFrame, num_clusters: int = 8, seed: int = 1
) -> DataFrame:
    """Return each ticker's k-means cluster ``style_no`` and its ``distance`` to the centroid."""
    points = materialize(compute_style_coordinates(quotes), "style-points")
    if points.select(*STYLE_AXES).distinct().limit(2).count() < 2:
        # MLlib cannot fit a model with fewer than two centroids.
        assigned = points.withColumn("style_no", F.lit(0))
    else:
        vectors = points.withColumn("features", array_to_vector(F.array(*STYLE_AXES)))
        k_means = KMeans(k=num_clusters, seed=seed, tol=0.02, predictionCol="style_no")
        assigned = k_means.fit(vectors).transform(vectors)
    # Small enough to broadcast: one row per cluster.
    centroids = assigned.groupBy("style_no").agg(
        *(F.avg(axis).alias(f"mean_{axis}") for axis in STYLE_AXES)
    )
    distance = F.sqrt(
        sum((F.col(axis) - F.col(f"mean_{axis}")) ** 2 for axis in STYLE_AXES)
    )
    with_centroids = assigned.join(F.broadcast(centroids), "style_no")
    return with_centroids.select("ticker", "style_no", distance.alias("distance"))
