from dataclasses import replace
from math import inf, nan

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import values
from zonecover.llm.cross_polytope import CrossPolytopeHash, hadamard
from zonecover.llm.nearest_neighbours import build_index, find_nearest_neighbours

COLUMNS = "query_id", "rank", "vec_id", "score"


def create_vectors_df(spark, rows):
    return spark.createDataFrame(list(rows), "vec_id long, embedding array<double>")


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_fast_transform_matches_hadamard_matrix():
    matrix = np.ones((1, 1))
    for _ in range(4):
        matrix = np.kron(matrix, [[1, 1], [1, -1]])
    assert np.allclose(hadamard(np.eye(16)), matrix / 4)


def test_probe_sequence_has_stable_prefix_and_covers_all_buckets():
    unit_vectors = normalize_vectors(np.random.default_rng(0).normal(size=(50, 8)))
    hasher = CrossPolytopeHash(8, n_tables=3, min_buckets=90)
    assert hasher.n_buckets == 16 * 6
    all_probes = hasher.probes(unit_vectors, hasher.n_buckets)
    assert (np.sort(all_probes.reshape(50, -1)) == np.arange(3 * 96)).all()
    assert all(
        (hasher.probes(unit_vectors, n) == all_probes[:, :, :n]).all() for n in (1, 5)
    )


@pytest.mark.parametrize(("n_clusters", "most_probed"), [(150, 0.05), (3000, 0.6)])
def test_recall_against_brute_force_with_exact_scores(spark, n_clusters, most_probed):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(n_clusters, 24))
    vectors = centres[rng.permutation(3000) % n_clusters] + rng.normal(
        0, 0.15, (3000, 24)
    )
    vectors_df = create_vectors_df(spark, enumerate(vectors.tolist()))
    queries_df = vectors_df.filter("vec_id % 10 = 0")
    index = build_index(vectors_df, queries_df, 5, bucket_rows=16, sample_queries=60)
    neighbours = values(
        find_nearest_neighbours(index, queries_df, block_rows=24), *COLUMNS
    )

    cosines = normalize_vectors(vectors) @ normalize_vectors(vectors).T - 9 * np.eye(
        len(vectors)
    )
    exact_top_k = np.argsort(-cosines, axis=1)[:, :5]
    assert [row[:2] for row in neighbours] == [
        (q, r) for q in range(0, 3000, 10) for r in range(1, 6)
    ]
    assert (
        np.mean(
            [vec_id in exact_top_k[query_id] for query_id, _, vec_id, _ in neighbours]
        )
        >= 0.9
    )
    assert all(
        score == pytest.approx(cosines[q, vec_id], abs=1e-14)
        for q, _, vec_id, score in neighbours
    )
    assert (
        index.recall >= 0.97 and index.n_probes <= most_probed * index.hasher.n_buckets
    )


def test_ties_between_duplicate_vectors_are_broken_by_lowest_id(spark):
    vectors_df = create_vectors_df(
        spark, [(n, [0.1, 0.2, 0.3]) for n in range(2000)] * 2
    )
    queries_df = vectors_df.filter("vec_id IN (1, 1500)")
    neighbours_df = find_nearest_neighbours(
        build_index(vectors_df, queries_df, 2), queries_df
    )
    assert values(neighbours_df, *COLUMNS[:3]) == [
        (1, 1, 0),
        (1, 2, 2),
        (1500, 1, 0),
        (1500, 2, 1),
    ]


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [1.0, nan], [-inf, 1.0]]
    valid_vectors = [[1.0, 0.0], [1e300, 1e300], [-1e-300], [0.0, 0.0, 2.0]]
    vectors_df = create_vectors_df(
        spark, [*enumerate(valid_vectors + invalid_vectors), (None, [1.0])]
    )
    vectors_df = vectors_df.withColumns(
        dict.fromkeys(["bucket", "score", "position"], F.lit("mine"))
    )
    index = replace(build_index(vectors_df, vectors_df, 5), n_probes=1)
    neighbours = values(find_nearest_neighbours(index, vectors_df), *COLUMNS)
    assert [row[0] for row in neighbours] == sorted([0, 1, 2, 3] * 3)
    assert neighbours[:3] == [
        (0, 1, 1, pytest.approx(0.5**0.5)),
        (0, 2, 3, 0),
        (0, 3, 2, -1),
    ]


def test_returns_empty_result_without_candidates_or_queries(spark):
    single_row_df = create_vectors_df(spark, [(0, [1.0])])
    empty_df = create_vectors_df(spark, [])
    for vectors_df, queries_df in [
        (single_row_df, single_row_df),
        (empty_df, single_row_df),
        (single_row_df, empty_df),
    ]:
        assert find_nearest_neighbours(
            build_index(vectors_df, queries_df, 5), queries_df
        ).isEmpty()
