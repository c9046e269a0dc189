from itertools import product

import numpy as np
import pytest

from headword.llm import nearest
from headword.llm.kmeans_tree import KMeansTree
from headword.llm.nearest import VectorIndex
from tests.helpers import to_multiset, make_df

SCHEMA = "vec_id long, embedding array<double>"


def run_search(spark, vectors, k, **options):
    """Query the index with every tenth vector and return the result rows, calibration and exact scores."""
    vectors_df = make_df(spark, enumerate(vectors.tolist()), SCHEMA)
    index = VectorIndex(vectors_df, **options)
    queries_df = vectors_df.filter("vec_id % 10 = 0")
    calibration = index.calibrate(queries_df, k, n_trials=100)
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    return (
        index.search(queries_df, k, calibration.n_leaves)
        .orderBy("query_id", "rank")
        .collect(),
        calibration,
        scores,
    )


def test_tree_traversal_visits_every_leaf_once():
    points = np.random.default_rng(0).normal(size=(2000, 8))
    tree = KMeansTree(points, branching=4, leaf_rows=20)
    assert sorted(tree.leaves_for(points[0])) == sorted(
        set(tree.leaf_of(points).tolist())
    )


def test_calibrated_recall_holds_on_full_query_set_with_partial_scan(
    spark, monkeypatch
):
    monkeypatch.setattr(nearest, "QUERY_BLOCK_CELLS", 2000)
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(60, 16))[rng.integers(60, size=4000)] + 0.5 * rng.normal(
        size=(4000, 16)
    )
    vectors *= rng.uniform(0.7, 1.4, (4000, 1))
    rows, calibration, scores = run_search(
        spark, vectors, 10, branching=5, leaf_rows=25, sample_rows=2000
    )
    assert [(row.query_id, row.rank) for row in rows] == list(
        product(range(0, 4000, 10), range(1, 11))
    )
    assert [row.score for row in rows] == pytest.approx(
        [scores[row.query_id, row.vec_id] for row in rows], rel=1e-12
    )
    top_k_cutoffs = np.partition(scores, -10, axis=1)[:, -10]
    assert (
        np.mean(
            [
                scores[row.query_id, row.vec_id] >= top_k_cutoffs[row.query_id]
                for row in rows
            ]
        )
        >= 0.9
    )
    assert calibration.recall >= 0.95 and calibration.n_leaves * 25 < len(vectors) / 4


def test_breaks_ties_by_smallest_id_in_oversized_leaf(spark):
    vectors = np.random.default_rng(2).normal(size=(900, 20)) / 10
    vectors[300:] = vectors[300] * 30
    rows, _, _ = run_search(spark, vectors, 3)
    assert [row.vec_id for row in rows if row.query_id in (300, 890)] == [
        301,
        302,
        303,
        300,
        301,
        302,
    ]


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors, 10),
        (None, [9.0, 9.0]),
        *[(1, [1.0, 2.0])] * 2,
        (2, [3.0]),
        (3, [-1.0, 0.0, 5.0]),
    ]
    vectors_df = make_df(spark, rows, SCHEMA)
    expected = [
        (1, 1, 2, 3),
        (1, 2, 3, -1),
        (2, 1, 1, 3),
        (2, 2, 3, -3),
        (3, 1, 1, -1),
        (3, 2, 2, -3),
    ]
    assert to_multiset(
        VectorIndex(vectors_df).search(vectors_df, k=20, n_leaves=1)
    ) == to_multiset(expected)
