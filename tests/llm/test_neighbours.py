"""Tests for nearest neighbour search against a brute-force reference."""

import math

import numpy as np
import pytest

from heliomark.llm.kd_tree import KdTree
from heliomark.llm.neighbours import chi_square_quantile, nearest_neighbours
from tests.checks import collect_sorted_rows
from tests.llm.corpora import make_dataframe

VECTORS_SCHEMA = "vec_id long, embedding array<double>, cell string"


def test_chi_square_quantiles_match_reference_values():
    actual = [
        chi_square_quantile(0.95, 1),
        chi_square_quantile(0.99, 12),
        chi_square_quantile(0.5, 2),
    ]
    assert actual == pytest.approx([3.841, 26.217, 2 * math.log(2)], abs=1e-3)


@pytest.mark.parametrize("n_points", [0, 1, 700])
def test_kd_tree_yields_all_points_in_distance_order(n_points):
    points = np.random.default_rng(0).integers(3, size=(n_points, 4)).astype(float)
    points[: n_points // 2] = 2
    indices = [
        index
        for batch, _ in KdTree(points, leaf_size=8).nearest_first(np.full(4, 0.25), 50)
        for index in batch
    ]
    assert sorted(indices) == list(range(n_points))
    assert (np.diff(np.square(points[indices] - 0.25).sum(axis=1)) >= 0).all()


def test_recall_and_exact_distances_across_cells_with_many_duplicate_vectors(spark):
    rng = np.random.default_rng(1)
    points = (
        rng.normal(size=(1500, 32))
        + 6 * rng.normal(size=(6, 32))[rng.integers(6, size=1500)]
    )
    points[::3] = points[0]
    vectors_df = make_dataframe(spark, enumerate(points.tolist()), VECTORS_SCHEMA)
    result_pdf = nearest_neighbours(
        vectors_df, vectors_df.where("vec_id % 5 = 0"), shard_rows=90
    ).toPandas()
    assert len(result_pdf) == 3000
    n_correct = 0
    for query_id, neighbours in result_pdf.sort_values("rank").groupby("query_id"):
        distances = np.linalg.norm(points - points[query_id], axis=1)
        expected_ids = [
            vec_id
            for vec_id in np.argsort(distances, kind="stable")
            if vec_id != query_id
        ][:10]
        assert list(neighbours.distance) == pytest.approx(
            sorted(distances[neighbours.vec_id]), rel=1e-12
        )
        assert query_id % 3 or list(neighbours.vec_id) == expected_ids
        n_correct += len(set(expected_ids) & set(neighbours.vec_id))
    assert n_correct >= 0.98 * len(result_pdf)


def test_ignores_invalid_vectors_and_breaks_ties_by_smaller_id(spark):
    valid_rows = [(0, [1.0, 0.0]), *[(2, [1.0, 1.0])] * 2, (1, [2.0]), (3, [1.0, 0.0])]
    invalid_embeddings = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    vectors_df = make_dataframe(
        spark,
        [*valid_rows, *enumerate(invalid_embeddings, start=4), (None, [1.0, 0.0])],
        VECTORS_SCHEMA,
    )
    result_df = nearest_neighbours(
        vectors_df, vectors_df.where("vec_id = 0 OR vec_id > 3")
    )
    assert collect_sorted_rows(result_df, "query_id", "rank", "vec_id", "distance") == [
        (0, 1, 3, 0.0),
        (0, 2, 1, 1.0),
        (0, 3, 2, 1.0),
    ]
    assert nearest_neighbours(vectors_df.limit(0), vectors_df).isEmpty()
