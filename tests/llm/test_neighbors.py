"""Test nearest neighbor search against brute force: recall, scores, ties and invalid vectors."""

from __future__ import annotations

import math
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tests.building import collect_sorted_rows
from tillstream.llm import neighbors
from tillstream.llm.multiprobe import LshTables, to_query_points, calibrate
from tillstream.llm.neighbors import IndexConfig, measure_recall, nearest_neighbors

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def make_clustered_vectors(count: int, dimensions: int, spread: float) -> np.ndarray:
    rng = np.random.default_rng(7)
    centers = rng.normal(size=(count // 40, dimensions)).repeat(40, axis=0)
    return centers + spread * rng.normal(size=centers.shape)


def test_recall_and_scores_with_unequal_norms_many_duplicates_and_split_cells(spark):
    matrix = make_clustered_vectors(2_400, 16, 0.5) * np.random.default_rng(1).uniform(
        0.5, 2, (2_400, 1)
    )
    matrix[::3] = matrix[0]
    vectors_df = spark.createDataFrame(list(enumerate(matrix.tolist())), VECTORS_SCHEMA)
    queries_df = vectors_df.filter("vec_id % 5 = 0")
    config = IndexConfig(sample_queries=100, cell_values=16 * 100)
    result_df = nearest_neighbors(vectors_df, queries_df, 10, config)
    query_ids, ranks, ids, scores = np.array(
        collect_sorted_rows(result_df), object
    ).T.reshape(4, 480, 10)

    dot_products = np.einsum("qd,nd->qn", matrix[::5], matrix)
    dot_products[np.arange(480), np.arange(0, 2_400, 5)] = -math.inf
    ground_truth = np.argsort(-dot_products, axis=1, kind="stable")[:, :10]
    recall = (
        np.mean(
            [
                len(set(actual) & set(expected))
                for actual, expected in zip(ids, ground_truth)
            ]
        )
        / 10
    )
    assert recall >= 0.9
    assert measure_recall(result_df, vectors_df, queries_df, 10) == pytest.approx(
        recall, abs=0.02
    )
    assert (query_ids.T == np.arange(0, 2_400, 5)).all() and (
        ranks == np.arange(1, 11)
    ).all()
    exact_scores = np.take_along_axis(dot_products, ids.astype(int), axis=1)
    np.testing.assert_allclose(scores.astype(float), exact_scores, rtol=1e-12)
    for ranking in map(list, map(zip, -scores, ids)):
        assert ranking == sorted(set(ranking))


def test_returns_all_candidates_when_fewer_than_k_and_ignores_invalid_vectors(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (3, [2.0, 5.0]),
        (2, [2.0, 1.0]),
        (1, [-1.0, 0.0]),
        (1, [-1.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [None, 1.0],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [9.0],
    ]
    rows = [*valid_rows, (None, [9.0, 9.0]), *enumerate(invalid_vectors, 10)]
    conflicting_cols = dict.fromkeys(["score", "norm", "cell", "query_id"], lit("x"))
    vectors_df = spark.createDataFrame(rows, VECTORS_SCHEMA).withColumns(
        conflicting_cols
    )
    result_df = nearest_neighbors(
        vectors_df, vectors_df.filter("vec_id NOT BETWEEN 1 AND 3"), 20
    )
    assert collect_sorted_rows(result_df) == [
        (0, 1, 2, 2.0),
        (0, 2, 3, 2.0),
        (0, 3, 1, -1.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_empty_result_without_candidates(spark, rows):
    vectors_df = spark.createDataFrame(rows, VECTORS_SCHEMA)
    result_df = nearest_neighbors(vectors_df, vectors_df, 5)
    assert (
        result_df.columns == ["query_id", "rank", "vec_id", "score"]
        and result_df.isEmpty()
    )


def assert_rerank_matches_brute_force(matrix: np.ndarray, k: int) -> int:
    """Assert that reranking matches scoring all candidates, and return the max shortlist size."""
    rng = np.random.default_rng(3)
    ids = np.arange(len(matrix))
    # Each vector is in two buckets. Buckets 40 and up are empty, so the last query has no candidates.
    keys = rng.integers(20, size=(len(matrix), 2)) + [0, 20]
    probe_keys = [
        *(rng.permutation(45)[: 1 + query_id] for query_id in range(39)),
        [44],
    ]
    vectors = pa.array(list(matrix))
    entries = pa.table({"vec_id": ids, "embedding": vectors}).take(ids.repeat(2))
    probes = pa.table(
        {"query_id": ids[:40], "embedding": vectors[:40], "keys": probe_keys}
    )
    with (
        patch.object(neighbors, "SCORES_PER_CHUNK", 5_000, create=True),
        patch.object(neighbors, "_best", wraps=neighbors._best) as scoring_spy,
    ):
        result = neighbors._rerank(
            entries.append_column("key", [keys.ravel()]), probes, k
        )
    matrix_f64 = matrix.astype(np.float64)
    for query_id, top_k in enumerate(result["best"].to_pylist()):
        is_candidate = np.isin(keys, probe_keys[query_id]).any(axis=1)
        negated_scores, expected_ids = neighbors._best(
            query_id,
            matrix_f64[query_id],
            ids[is_candidate],
            matrix_f64[is_candidate],
            k,
        )
        np.testing.assert_array_equal(
            [entry["vec_id"] for entry in top_k], expected_ids
        )
        np.testing.assert_array_equal(
            [entry["negated"] for entry in top_k], negated_scores
        )
    return max(len(call.args[2]) for call in scoring_spy.call_args_list)


@pytest.mark.parametrize("precision", [np.float32, np.float64])
def test_rerank_computes_exact_scores_only_for_shortlist(precision):
    assert (
        assert_rerank_matches_brute_force(
            make_clustered_vectors(2_000, 33, 1.0).astype(precision), k=5
        )
        <= 13
    )


@pytest.mark.parametrize("scale", [1.0, 1e-161, 1e154])
def test_shortlist_handles_ties_rounding_underflow_and_overflow(scale):
    # Permuting the components gives scores that are equal or differ only by rounding error.
    rng = np.random.default_rng(5)
    matrix = rng.permuted(np.tile(rng.normal(size=33), (2_000, 1)), axis=1)
    matrix[:40:2], matrix[1_000:] = np.linspace(0.01, 0.02, 20)[:, None], matrix[41]
    with np.errstate(all="ignore"):
        assert_rerank_matches_brute_force(matrix * scale, k=25)


def test_earlier_probes_find_more_neighbors():
    points = to_query_points(make_clustered_vectors(40_000, 16, 0.2))
    tables = LshTables(dimensions=17, tables=1, functions=8, width=0.8, probes=40)
    probe_keys = tables.probe_keys(points[::40]).repeat(40, axis=0)
    hits = (probe_keys == tables.keys(points)).sum(axis=0)
    assert (probe_keys[::40, 0] == tables.keys(points[::40])[:, 0]).all()
    assert hits[0] > hits[1:4].mean() > hits[4:12].mean() > hits[12:].mean() > 0


def test_queries_scan_small_fraction_of_clustered_vectors():
    points = to_query_points(make_clustered_vectors(20_000, 32, 0.2))
    queries = points[:2_000:40]
    query_indices = np.arange(2_000) // 40
    tables = calibrate(
        queries,
        points[:2_000],
        query_indices,
        points[::5],
        total=20_000,
        tables=4,
        recall=0.96,
    )
    keys = tables.keys(points)
    held_out_ids = range(4_000, 8_000, 40)
    candidate_masks = [
        np.isin(keys, probes).any(axis=1)
        for probes in tables.probe_keys(points[held_out_ids])
    ]
    assert np.mean(candidate_masks) < 0.02
    assert (
        np.mean(
            [
                mask[start : start + 40]
                for mask, start in zip(candidate_masks, held_out_ids)
            ]
        )
        >= 0.9
    )
