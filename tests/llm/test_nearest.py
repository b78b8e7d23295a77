"""Test approximate nearest neighbour search against brute force."""

import math
from itertools import product

import numpy as np
import pytest

from flightlens.llm import nearest, queries
from flightlens.llm.hilbert import (
    select_complementary_curves,
    hilbert_keys,
    generate_candidate_curves,
)
from flightlens.llm.nearest import SearchSettings, nearest_neighbours
from tests.building import read_input, settings, values
from tests.llm.corpus import NO_BROADCAST_CONF, make_df_with_extra_columns

VECTOR_SCHEMA = {"vec_id": "bigint", "embedding": "array<double>"}
RESULT_COLUMNS = ("query_id", "rank", "vec_id", "score")


def compute_recall(result, points: np.ndarray, query_ids: range, k: int) -> float:
    """Return recall@k, asserting that each query has ``k`` ranked rows with exact scores."""
    by_query = result.toArrow().to_pandas().sort_values("rank").groupby("query_id")
    assert list(by_query.groups) == list(query_ids)
    hits = 0
    for query_id, rows in by_query:
        scores = (points * points[query_id]).sum(axis=1)
        scores[query_id] = -np.inf
        assert (
            list(rows["rank"]) == list(range(1, k + 1))
            and rows.score.is_monotonic_decreasing
        )
        assert list(rows.score) == pytest.approx(scores[rows.vec_id], rel=1e-12)
        hits += len(set(rows.vec_id) & set(np.argsort(-scores, kind="stable")[:k]))
    return hits / k / len(query_ids)


@pytest.mark.parametrize(("axes", "bits"), [(1, 4), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(1 << bits), repeat=axes)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_curves_are_selected_by_marginal_gain():
    best = [1, 1, 1, 50]
    redundant = [2, 2, 2, 50]
    complementary = [40, 40, 40, 1]
    distances = np.array([redundant, best, complementary])
    assert select_complementary_curves(distances, 2) == [1, 2]
    assert select_complementary_curves(distances, 5) == [1, 2, 0]
    assert select_complementary_curves(distances[:, :0], 2) == [0, 1]


def test_alternate_candidate_curves_project_onto_principal_axes():
    rng = np.random.default_rng(0)
    sample = rng.normal(size=(500, 6)) * [0.01, 5, 0.01, 0.01, 9, 0.01]
    principal, unconstrained = (
        curve.projection for curve in generate_candidate_curves(sample, 2, 2, rng)
    )
    assert np.linalg.norm(principal[[1, 4]]) > 0.999 * np.linalg.norm(principal)
    assert np.linalg.norm(unconstrained[[1, 4]]) < 0.9 * np.linalg.norm(unconstrained)


def test_query_meets_recall_target(spark, small_dir):
    vectors = read_input(small_dir, "embeddings").sort_by("vec_id")
    points = np.array(vectors["embedding"].to_pylist())
    result = queries.nearest_embeddings(spark, small_dir)
    assert compute_recall(result, points, range(0, len(points), 20), 20) >= 0.9


def test_clustered_vectors_need_only_narrow_windows(spark, monkeypatch):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(150, 32)).repeat(40, axis=0) + rng.normal(
        0, 0.1, (6000, 32)
    )
    vectors = make_df_with_extra_columns(
        spark, VECTOR_SCHEMA, enumerate(points.tolist())
    )
    window_radii, original_cells = [], nearest._cells
    monkeypatch.setattr(
        nearest,
        "_cells",
        lambda *args: window_radii.append(args[1]) or original_cells(*args),
    )
    search_settings = SearchSettings(calibration_queries=60)
    result = nearest_neighbours(
        vectors, vectors.where("vec_id % 10 = 0"), 10, search_settings
    )
    assert compute_recall(result, points, range(0, 6000, 10), 10) >= 0.9
    assert window_radii[0] < 0.02 * len(points)


def test_handles_duplicate_vectors_and_unequal_norms(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(900, 8)) * rng.uniform(0.5, 2, (900, 1))
    points[::3] = 3
    vectors = make_df_with_extra_columns(
        spark, VECTOR_SCHEMA, enumerate(points.tolist())
    )
    search_settings = SearchSettings(cell_rows=50)
    result = nearest_neighbours(
        vectors, vectors.where("vec_id % 2 = 0"), 5, search_settings
    )
    assert compute_recall(result, points, range(0, 900, 2), 5) >= 0.9
    assert values(result.where("query_id = 6"), "vec_id", by=["rank"]) == [
        0,
        3,
        9,
        12,
        15,
    ]


def test_duplicates_that_cannot_reach_top_k_are_not_indexed(spark, monkeypatch):
    vectors = make_df_with_extra_columns(
        spark, VECTOR_SCHEMA, [(n, [2, 1] if n < 300 else [1, 0]) for n in range(303)]
    )
    indexed_dfs, original_places = [], nearest._places
    monkeypatch.setattr(
        nearest,
        "_places",
        lambda *args: indexed_dfs.append(args[0]) or original_places(*args),
    )
    with settings(spark, NO_BROADCAST_CONF):
        result = nearest_neighbours(vectors, vectors, 3)
        actual = values(result, "query_id", "vec_id", by=["query_id", "rank"])
    assert actual == [
        (query, n) for query in range(303) for n in sorted({0, 1, 2, 3} - {query})[:3]
    ]
    assert values(indexed_dfs[0].where("NOT is_query"), "id", by=["id"]) == [
        0,
        1,
        2,
        3,
        300,
        301,
        302,
    ]


def test_handles_edge_case_rows(spark):
    invalid_vectors = [None, [], [0, 0], [1, None], [1, math.nan], [math.inf, 1]]
    rows = [
        (0, [1, 1]),
        (1, [2]),
        (2, [0, 2]),
        (2, [9, 9]),
        (3, [-1, 0]),
        (None, [5, 5]),
    ]
    vectors = make_df_with_extra_columns(
        spark, VECTOR_SCHEMA, [*rows, *enumerate(invalid_vectors, start=10)]
    )
    result = nearest_neighbours(vectors, vectors.where("vec_id = 0 OR vec_id >= 10"))
    assert values(result, *RESULT_COLUMNS, by=["rank"]) == [
        (0, 1, 1, 2),
        (0, 2, 2, 2),
        (0, 3, 3, -1),
    ]
    single_df = vectors.where("vec_id = 0")
    for candidates, query_df in (
        (single_df, single_df),
        (single_df.limit(0), single_df),
        (single_df, single_df.limit(0)),
    ):
        assert values(nearest_neighbours(candidates, query_df), *RESULT_COLUMNS) == []
