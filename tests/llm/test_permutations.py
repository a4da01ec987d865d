"""Tests for the permutation index against brute-force nearest-neighbour search."""

from __future__ import annotations

import math

import numpy as np
import pytest

from starcast.llm.permutations import (
    SearchSettings,
    InvertedFiles,
    PermutationIndex,
    PermutationSettings,
    build_postings,
)
from starcast.llm.queries import nearest_neighbours
from tests.comparison import assert_same_rows, fetch_sql_rows

VECTORS_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


def brute_force_top_k(rows, query_ids, k):
    ids = np.array([vec_id for vec_id, _ in rows])
    matrix = np.array([vector for _, vector in rows])
    for query_id in query_ids:
        scores = (matrix * matrix[ids == query_id]).sum(axis=1)
        top_k = [
            row for row in np.lexsort((ids, -scores))[: k + 1] if ids[row] != query_id
        ][:k]
        yield from (
            (query_id, rank, int(ids[row]), float(scores[row]))
            for rank, row in enumerate(top_k, 1)
        )


def recall(results, ground_truth):
    expected_pairs = {(query_id, vec_id) for query_id, _, vec_id, _ in ground_truth}
    assert len(results) == len(expected_pairs)
    return len(expected_pairs & {(row.query_id, row.vec_id) for row in results}) / len(
        expected_pairs
    )


def test_sample_data_meets_recall_target(spark, sample_dir):
    vectors = dict(
        fetch_sql_rows(sample_dir, "SELECT vec_id, embedding::DOUBLE[] FROM embeddings")
    )
    results = sorted(nearest_neighbours(spark, sample_dir).collect())
    assert (
        recall(
            results,
            brute_force_top_k(
                list(vectors.items()), [n for n in vectors if n % 20 == 0], 20
            ),
        )
        >= 0.9
    )
    assert results == sorted(
        results, key=lambda row: (row.query_id, -row.score, row.vec_id)
    )
    dot_products = [
        np.dot(vectors[row.query_id], vectors[row.vec_id]) for row in results
    ]
    assert [row.score for row in results] == pytest.approx(dot_products, abs=1e-12)


def test_recall_with_varying_norms_and_dense_cluster_across_tiles(table):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(6000, 32)) * rng.lognormal(0, 0.3, (6000, 1))
    matrix[::3] = matrix[0] + rng.normal(0, 0.1, (2000, 32))
    rows = list(enumerate(matrix.tolist()))
    vectors_df = table(rows, VECTORS_SCHEMA)
    ground_truth = list(brute_force_top_k(rows, range(0, 6000, 20), 10))
    index = PermutationIndex.build(
        vectors_df,
        PermutationSettings(shard_rows=2500, block_queries=120, trial_queries=60),
    )
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    measured_recall = recall(index.search(queries_df, 10).collect(), ground_truth)
    assert measured_recall >= 0.9 and index.recall(queries_df, 10) == pytest.approx(
        measured_recall
    )
    # As a baseline, reranking a random 5% of the rows would give 5% recall.
    assert (
        recall(
            index.search(queries_df, 10, SearchSettings(share=0.05)).collect(),
            ground_truth,
        )
        > 0.7
    )


def test_queries_on_clustered_vectors_probe_few_shards_regardless_of_shard_count(table):
    rng = np.random.default_rng(3)
    probes_per_query = []
    for n_clusters in (15, 60):
        centres = rng.normal(size=(n_clusters, 24))[
            rng.integers(n_clusters, size=80 * n_clusters)
        ]
        matrix = centres / np.linalg.norm(centres, axis=1, keepdims=True) + rng.normal(
            0, 0.05, centres.shape
        )
        rows = list(enumerate(matrix.tolist()))
        query_ids = range(0, len(matrix), 20)
        vectors_df = table(rows, VECTORS_SCHEMA)
        index = PermutationIndex.build(
            vectors_df,
            PermutationSettings(pivots=256, shard_rows=160, trial_queries=40),
        )
        queries_df = vectors_df.filter("vec_id % 20 = 0")
        search_settings = index.calibrate(queries_df, 10)
        assert (
            recall(
                index.search(queries_df, 10, search_settings).collect(),
                brute_force_top_k(rows, query_ids, 10),
            )
            >= 0.9
        )
        probes_per_query.append(
            index.visits(queries_df, search_settings, 10).count() / len(query_ids)
        )
    assert index.n_shards == 30 and max(probes_per_query) < 3


def test_saved_index_with_duplicate_vectors_has_balanced_shards_and_returns_k_results(
    spark, table, tmp_path
):
    matrix = np.random.default_rng(4).integers(1, 9, size=(300, 6)) * [
        1.0,
        -1.0,
        1.0,
        1.0,
        -1.0,
        1.0,
    ]
    matrix[::3] = matrix[0]
    rows = list(enumerate(matrix.tolist()))
    PermutationIndex.build(
        table(rows, VECTORS_SCHEMA), PermutationSettings(shard_rows=32)
    ).save(f"{tmp_path}/index")
    index = PermutationIndex.load(spark, f"{tmp_path}/index")
    queries_df = table(rows[:4], VECTORS_SCHEMA)
    assert_same_rows(
        index.rows.groupBy("shard").count(), [(shard, 30) for shard in range(10)]
    )
    assert_same_rows(
        index.search(queries_df, 40, SearchSettings(reach=1)),
        brute_force_top_k(rows, range(4), 40),
    )
    assert index.search(queries_df, 29, SearchSettings(reach=1)).count() == 4 * 29


def test_edge_cases_match_brute_force(table, cluttered):
    valid_rows = [
        (-20, [1.0, 0.0]),
        (3, [2.0, 1.0]),
        (1, [2.0, 1.0]),
        (2, [-1.0, 0.0]),
        (4, [1e-30, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    vectors_df = cluttered(
        table(
            [
                *valid_rows,
                valid_rows[0],
                (5, [3.0]),
                (None, [9.0, 9.0]),
                *enumerate(invalid_vectors, 10),
            ],
            VECTORS_SCHEMA,
        )
    )
    padded_rows = [*valid_rows, (5, [3.0, 0.0])]
    assert_same_rows(
        PermutationIndex.build(vectors_df).search(vectors_df),
        brute_force_top_k(padded_rows, dict(padded_rows), 20),
    )


def test_empty_table(table):
    index = PermutationIndex.build(table([], VECTORS_SCHEMA))
    assert (
        index.search(table([], VECTORS_SCHEMA)).collect()
        == index.search(table([(0, [1.0])], VECTORS_SCHEMA)).collect()
        == []
    )


def test_inverted_files_compute_footrule_distance():
    def get_pivot_ranks(prefix):
        return np.array(
            [
                prefix.tolist().index(pivot) if pivot in prefix else 5
                for pivot in range(12)
            ]
        )

    rng = np.random.default_rng(2)
    query, *rows = (rng.permutation(12)[:5] for _ in range(40))
    expected = [
        np.abs(get_pivot_ranks(row) - get_pivot_ranks(query)).sum() for row in rows
    ]
    assert (
        InvertedFiles(build_postings(np.array(rows)), 12).footrule(query).tolist()
        == expected
    )
