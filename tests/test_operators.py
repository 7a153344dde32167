"""Tests for generic operators against brute-force results, with groups spanning partitions."""

import math
import random
import statistics
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from valuescreen.operators.clipping import sigma_clip
from valuescreen.operators.combining import salted_join
from valuescreen.operators.components import connected_components
from valuescreen.operators.neighbours import find_nearest_neighbours
from valuescreen.operators.ordered import (
    OrderedGroups,
    agg_following,
    agg_preceding,
    agg_over_group,
)
from valuescreen.operators.picking import TIME_BOUND_SLOTS, prefilter_latest_candidates
from valuescreen.operators.rates import with_yearly_factor
from valuescreen.session import create_local_dataframe, overridden

ROW_SCHEMA = "key string, id long, value double"


def make_skewed_rows(count: int, value_fn) -> list[tuple]:
    """Generate rows where about half share one hot key and about a fifth have a null key."""
    rng = random.Random(3)
    keys = ["hot"] * 10 + [None] * 4 + list("abxyz")
    return [(rng.choice(keys), row_id, value_fn(rng)) for row_id in range(count)]


@pytest.mark.parametrize("bounds, extra", [(TIME_BOUND_SLOTS, []), (1, [("a", 8)])])
def test_prefilter_keeps_all_latest_rows_despite_slot_collisions(spark, bounds, extra):
    required_rows = [("a", 9), ("a", 9), ("a", None), ("b", 5), ("c", None), (None, 7)]
    df = create_local_dataframe(
        spark, "key string, time long", [*required_rows, ("a", 8), ("b", 4), (None, 1)]
    )
    candidates = prefilter_latest_candidates(df, "key", "time", bounds=bounds).collect()
    assert sorted(map(tuple, candidates), key=str) == sorted(
        required_rows + extra, key=str
    )


def group_by_key(rows) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[row[0]].append(row)
    return groups


def max_partition_share(df) -> float:
    partitions = group_by_key(df.select(F.spark_partition_id(), "*").collect())
    sizes = [len(partition) for partition in partitions.values()]
    return max(sizes) / sum(sizes)


@pytest.mark.usefixtures("many_slices")
class TestOrdered:
    def test_running_aggregates(self, spark):
        rows = make_skewed_rows(
            400, lambda rng: rng.choice([None, None, float(rng.randint(-9, 9))])
        )
        result = OrderedGroups.of(
            create_local_dataframe(spark, ROW_SCHEMA, rows), ["key"], ["id"]
        ).with_running(
            high=agg_preceding(F.max, "value"),
            rest=agg_following(F.sum, "value"),
            low=agg_over_group(F.min, "value"),
        )

        def aggregate(agg_fn, window_rows):
            values = [value for _, _, value in window_rows if value is not None]
            return agg_fn(values) if values else None

        expected = [
            (
                *row,
                aggregate(max, group[:i]),
                aggregate(sum, group[i + 1 :]),
                aggregate(min, group),
            )
            for group in group_by_key(rows).values()
            for i, row in enumerate(group)
        ]
        assert_same_rows(result.rows.collect(), expected)

    def test_row_numbers_and_medians_after_filter(self, spark):
        rows = make_skewed_rows(401, lambda rng: float(rng.randint(0, 60)))
        ordered = OrderedGroups.of(
            create_local_dataframe(spark, ROW_SCHEMA, rows), ["key"], ["value", "id"]
        )
        result = ordered.where("value > 20").numbered().with_median("median")
        filtered_rows = sorted(
            (row for row in rows if row[2] > 20), key=lambda row: (row[2], row[1])
        )
        expected = [
            (
                *row,
                position,
                len(group),
                statistics.median(value for _, _, value in group),
            )
            for group in group_by_key(filtered_rows).values()
            for position, row in enumerate(group, start=1)
        ]
        assert_same_rows(result.rows.collect(), expected)

    def test_global_row_numbering_avoids_single_partition(self, spark):
        with overridden(spark, {"spark.sql.shuffle.partitions": "32"}):
            numbered_df = (
                OrderedGroups.of(spark.range(5000), [], ["id"]).numbered().rows
            )
            assert numbered_df.where(
                "position <> id + 1 OR group_size <> 5000"
            ).isEmpty()
            assert max_partition_share(numbered_df) < 0.2


@pytest.mark.usefixtures("many_slices")
@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join_and_reduces_skew(spark, how):
    skewed_df = spark.range(3000).selectExpr("if(id % 3 > 0, 0, id) AS key", "id")
    lookup_df = spark.range(4000).selectExpr("id DIV 2 AS key", "id AS label")
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = salted_join(
            skewed_df, lookup_df, ["key"], ["id"], how, rows_per_salt=20
        )
        assert_same_rows(
            joined_df.collect(), skewed_df.join(lookup_df, "key", how).collect()
        )
        assert max_partition_share(joined_df) < 0.25


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(5)
    chain = rng.sample(range(150), 150)
    edges = list(zip(chain, chain[1:])) + [(230, leaf) for leaf in range(200, 260)]
    edges += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(60)]
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    ]
    result_df = connected_components(
        create_local_dataframe(spark, "a long, b long", edges), "a", "b"
    )
    assert_same_rows(result_df.collect(), expected)


def test_yearly_factor_discounts_cash_flows_to_price_in_extreme_cases(spark):
    cases = [
        (100.0, [(110.0, 1.0)]),
        (100.0, [(1.0, 1 / 365), (2.0, 1.5), (40.0, 3.2)]),
        (1.0, [(1.5, 1 / 365), (1e6, 3.0)]),
        (1e9, [(1e-4, 0.01), (1e-3, 1.0)]),
        (5.0, [(0.01, day / 365) for day in range(1, 1200)]),
    ]
    schema = "price double, flows array<struct<amount: double, years: double>>"
    df = create_local_dataframe(spark, schema, cases)
    for price, flows, factor in with_yearly_factor(
        df, "x", df.flows, df.price
    ).collect():
        present_value = sum(
            amount * math.exp(-years * math.log(factor)) for amount, years in flows
        )
        assert present_value == pytest.approx(price, rel=1e-11)


@pytest.mark.usefixtures("many_slices")
@pytest.mark.parametrize("end_values", [12, 10_000])
def test_sigma_clip_result_is_independent_of_pass_count(spark, end_values):
    heavy_tailed = make_skewed_rows(
        900, lambda rng: rng.gauss(0, 1) / rng.uniform(0.05, 1)
    )
    rows = [row for row in heavy_tailed if row[0] is not None] + [("single", 0, 1.5)]
    rows += [("equal", row_id, 0.1) for row_id in range(50)] + [("equal", 50, 9.0)]
    expected = []
    for key, group in group_by_key(rows).items():
        inliers = np.array([value for _, _, value in group])
        while (
            np.ptp(inliers)
            and (
                is_outlier := abs(inliers - inliers.mean()) > 3 * inliers.std(ddof=1)
            ).any()
        ):
            inliers = inliers[~is_outlier]
        expected.append((key, len(group), len(inliers), float(inliers.mean())))
    ordered = OrderedGroups.of(
        create_local_dataframe(spark, ROW_SCHEMA, rows), ["key"], ["value", "id"]
    )
    assert_same_rows(sigma_clip(ordered, end_values=end_values).collect(), expected)


class TestNearestNeighbours:
    def search(self, spark, points):
        rows = [
            (str(point_id), *point) for point_id, point in enumerate(points.tolist())
        ]
        points_df = create_local_dataframe(
            spark, "name string, a double, b double, c double, d double", rows
        )
        return find_nearest_neighbours(
            points_df, "name", list("abcd"), extent=5.0, count=5
        ).collect()

    def test_recall_with_many_duplicate_points(self, spark):
        points = np.random.default_rng(0).lognormal(0, 0.8, (9000, 4)).clip(max=5)
        points[:3000] = points[0]
        neighbours = group_by_key(self.search(spark, points))
        recalls = []
        for point_id, point in enumerate(points):
            distances = np.sqrt(((points - point) ** 2).sum(axis=1))
            _, ranks, peers, reported_distances = zip(*neighbours[str(point_id)])
            assert ranks == (1, 2, 3, 4, 5) and len(set(peers) - {str(point_id)}) == 5
            assert np.allclose(reported_distances, distances[list(map(int, peers))])
            recalls.append(
                np.mean(
                    np.array(reported_distances)
                    <= np.partition(distances, 5)[5] + 1e-12
                )
            )
        assert np.mean(recalls[:3000]) == 1 and np.mean(recalls[3000:]) > 0.97

    @pytest.mark.parametrize("count", [0, 1, 4])
    def test_fewer_points_than_requested_neighbours(self, spark, count):
        assert len(self.search(spark, np.eye(4)[:count])) == count * max(count - 1, 0)
