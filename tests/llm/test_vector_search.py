"""Tests for nearest-neighbour search against a brute-force implementation."""

import math

import numpy as np
import pytest

from tests.compare import assert_same_rows
from tests.llm import brute_force
from valuescreen.llm.vector_search import build_index, prune_candidates
from valuescreen.session import create_local_dataframe

COLUMNS = "vec_id long, embedding array<double>"


def test_recall_when_skewed_by_duplicate_vectors(spark):
    rng = np.random.default_rng(1)
    matrix = 1000 + rng.normal(size=(30, 40))[rng.integers(30, size=3000)]
    matrix += 0.5 * rng.normal(size=matrix.shape)
    matrix[::3] = matrix[0]
    vectors_df = create_local_dataframe(spark, COLUMNS, enumerate(matrix.tolist()))
    index = build_index(vectors_df, cell_values=40 * 50)
    queries_df = vectors_df.where("vec_id % 50 = 0")
    assert index.probes < len(index.list_sizes) / 2
    assert index.cells.selectExpr("max(length(vec_ids)) / 8").first()[0] < 100

    expected = brute_force.find_nearest_neighbours(
        dict(enumerate(matrix)), range(0, 3000, 50)
    )
    assert_same_rows(index.search(queries_df, exact=True).collect(), expected)
    actual_pairs = {
        (row.query_id, row.vec_id) for row in index.search(queries_df).collect()
    }
    recall = len(
        actual_pairs & {(query_id, vec_id) for query_id, _, vec_id, _ in expected}
    ) / len(expected)
    assert index.recall(queries_df) == recall >= 0.9
    assert {vec_id for query_id, vec_id in actual_pairs if query_id == 150} == set(
        range(0, 30, 3)
    )


def test_search_skips_invalid_vectors_and_returns_valid_ones(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [
        (0, [3.0, 0.0]),
        (1, [3.0, 4.0]),
        (1, [9.0, 9.0]),
        (2, [3.0, -4.0]),
        (3, [2.0]),
    ]
    vectors_df = create_local_dataframe(
        spark, COLUMNS, [*rows * 2, *enumerate(invalid_vectors, 10), (None, [3.0, 0.0])]
    )
    neighbours_df = build_index(vectors_df).search(
        vectors_df.where("vec_id = 0 OR vec_id >= 10")
    )
    assert_same_rows(
        neighbours_df.collect(), [(0, 1, 3, 1.0), (0, 2, 1, 4.0), (0, 3, 2, 4.0)]
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_search_returns_empty_result_without_neighbours(spark, rows):
    vectors_df = create_local_dataframe(spark, COLUMNS, rows).selectExpr(
        "*", "1 AS vector", "2 AS list", "3 rank"
    )
    assert build_index(vectors_df).search(vectors_df).isEmpty()


def test_significance_test_prunes_candidate_kept_by_partial_distance():
    query = [np.zeros((1, 16))] * 8
    candidates = [np.array([[0.2] * 16, [0.05] * 16]), *[np.zeros((2, 16))] * 7]
    assert list(
        prune_candidates(query, candidates, np.ones(1), significance=2.1)[1]
    ) == [1]
    assert list(
        prune_candidates(query, candidates, np.ones(1), significance=math.inf)[1]
    ) == [0, 1]
