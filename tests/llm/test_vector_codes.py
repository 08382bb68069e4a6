import hashlib
import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import physical_plan, write_corpus
from tests.support import assert_same_rows, read_table, collect_records, values
from zonecover.llm import plans
from zonecover.llm.orchard import ArbitraryPrecisionSearch, OrchardSearch
from zonecover.llm.vector_codes import (
    Codebooks,
    decode_vectors,
    encode_vectors,
    train_codebooks,
)

VECTORS_SCHEMA = "vec_id long, embedding array<double>"
DENSE_POINTS = st.lists(st.tuples(*[st.integers(-3, 3)] * 2), min_size=1, max_size=20)
# Magnitudes near, and far above, the thresholds where the search switches numeric types.
WIDE_RANGE_COORDINATES = st.builds(
    lambda magnitude, factor, offset: magnitude * factor + offset,
    st.sampled_from([1, 63_270_843, 379_625_062, 2**31, 2**63, 10**40]),
    st.integers(-2, 2),
    st.integers(-1, 1),
)
SCATTERED_POINTS = st.lists(
    st.tuples(WIDE_RANGE_COORDINATES, WIDE_RANGE_COORDINATES), min_size=1, max_size=8
)


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def brute_force_codes(rows: list[dict]) -> list[dict]:
    def is_valid(vector):
        return vector is not None and all(
            x is not None and math.isfinite(x) for x in vector
        )

    rows = sorted(
        (row for row in rows if is_valid(row["embedding"])), key=lambda r: r["vec_id"]
    )
    fixed_point = np.array(
        [[math.floor(4096 * x) for x in row["embedding"]] for row in rows], object
    )
    codes, errors, components = [], 0, []
    for subvectors in np.hsplit(fixed_point, 8):
        centroids = subvectors[:16].copy()
        for _ in range(6):
            nearest = squared_distances(subvectors, centroids).argmin(axis=1)
            for i in set(nearest):
                centroids[i] = subvectors[nearest == i].sum(axis=0) // len(
                    subvectors[nearest == i]
                )
        distances = squared_distances(subvectors, centroids)
        codes.append(distances.argmin(axis=1).tolist())
        errors += distances.min(axis=1)
        components += centroids.ravel().tolist()
    label_errors = Counter()
    for row, error in zip(rows, errors.tolist()):
        label_errors[row["label"]] += error
    return [
        {
            "vec_id": row["vec_id"],
            "code": bytes(code).hex(),
            "error": error if error < 2**63 else None,
            "label_error": (
                label_errors[row["label"]]
                if label_errors[row["label"]] < 2**63
                else None
            ),
            "codebooks_sha256": hashlib.sha256(
                ",".join(map(str, components)).encode()
            ).hexdigest(),
        }
        for row, code, error in zip(rows, zip(*codes), errors.tolist())
    ]


@settings(max_examples=300, deadline=None)
@given(DENSE_POINTS, DENSE_POINTS)
def test_orchard_search_matches_brute_force(centroids, points):
    centroids = np.array(centroids)
    points = np.array(points)
    result = OrchardSearch(centroids).nearest(points)
    distances = squared_distances(points, centroids)
    assert result.entry.tolist() == distances.argmin(axis=1).tolist()
    assert result.distance.tolist() == distances.min(axis=1).tolist()


@settings(max_examples=500, deadline=None)
@given(SCATTERED_POINTS, SCATTERED_POINTS)
def test_arbitrary_precision_search_is_exact(centroids, points):
    centroids = np.array(centroids, object)
    points = np.array(points, object)
    result = ArbitraryPrecisionSearch(centroids).nearest(points)
    distances = squared_distances(points, centroids)
    assert result.entry.tolist() == distances.argmin(axis=1).tolist()
    assert result.distance.tolist() == distances.min(axis=1).tolist()


def test_small_points_use_int64_despite_outlier_centroid():
    centroids = np.array([[10**40, 0], [5, 5], [-5, -5]], object)
    result = ArbitraryPrecisionSearch(centroids).nearest(np.array([[4, 4], [-9, 0]]))
    assert (result.entry.tolist(), result.distance.dtype) == ([1, 2], np.int64)


def test_orchard_search_prunes_most_centroids_of_well_fitted_codebook():
    rng = np.random.default_rng(0)
    centroids = rng.integers(-4096, 4096, (256, 3))
    points = centroids.repeat(4, axis=0) + rng.integers(-50, 50, (1024, 3))
    result = OrchardSearch(centroids).nearest(points)
    assert (
        result.entry.tolist()
        == squared_distances(points, centroids).argmin(axis=1).tolist()
    )
    assert result.n_measured < 0.1 * len(points) * len(centroids)


def test_sample_codes_match_brute_force(spark, sample_tables):
    expected = brute_force_codes(read_table(sample_tables, "embeddings"))
    assert_same_rows(plans.vector_codes(spark, str(sample_tables)), expected)


@pytest.mark.parametrize("n_vectors", [3, 60])
def test_invalid_vectors_ties_and_duplicates_match_brute_force(
    spark, tmp_path, n_vectors
):
    coarse_vectors = np.random.default_rng(1).integers(-3, 3, (n_vectors, 16)) / 5000
    invalid_vectors = [
        None,
        *([value] + [0.0] * 15 for value in (None, math.nan, math.inf, -math.inf)),
    ]
    rows = [
        {"vec_id": i - 3, "embedding": vector, "label": [None, 0, 1][i % 3]}
        for i, vector in enumerate(invalid_vectors + coarse_vectors.tolist())
    ]
    corpus_dir = write_corpus(tmp_path, embeddings=rows[::-1] + rows[-2:])
    expected = brute_force_codes(read_table(tmp_path, "embeddings"))
    assert_same_rows(plans.vector_codes(spark, corpus_dir), expected)


def test_large_offsets_and_outliers_match_brute_force(spark, tmp_path):
    vectors = np.random.default_rng(3).normal(size=(60, 16))
    vectors[:, 0] += 1e6
    vectors[[2, 5, 41, 44], 4:8] *= 1e37
    rows = [
        {"vec_id": i, "embedding": vector, "label": i % 3}
        for i, vector in enumerate(vectors.tolist())
    ]
    corpus_dir = write_corpus(tmp_path, embeddings=rows)
    expected = brute_force_codes(read_table(tmp_path, "embeddings"))
    assert {row["label_error"] is None for row in expected} == {True, False}
    actual = collect_records(plans.vector_codes(spark, corpus_dir).orderBy("vec_id"))
    assert actual == expected


@pytest.mark.parametrize("components", [[], [1, -2, 3, 4], [1, -(10**40), 2**63, 4]])
def test_codebooks_json_round_trip(components):
    codebooks = Codebooks(np.array(components, object).reshape(2, -1, 2), scale=8)
    restored = Codebooks.from_json(codebooks.to_json())
    assert (restored.scale, restored.sha256()) == (8, codebooks.sha256())
    assert restored.entries.shape == codebooks.entries.shape


def test_error_is_squared_distance_to_decoded_vector(spark):
    vectors = np.random.default_rng(2).normal(size=(200, 6))
    df = spark.createDataFrame(enumerate(vectors.tolist()), VECTORS_SCHEMA)
    codebooks = train_codebooks(df, n_parts=2, n_entries=32, n_rounds=1, scale=128)
    encoded_df = encode_vectors(df, codebooks)
    assert "Exchange" not in physical_plan(encoded_df)
    for row in collect_records(decode_vectors(encoded_df, codebooks)):
        residual = np.floor(128 * vectors[row["vec_id"]]) - 128 * np.array(
            row["decoded"]
        )
        assert (len(row["code"]), row["error"]) == (2, residual @ residual)


def test_short_vectors_are_zero_padded_and_large_components_stay_exact(spark):
    rows = [(1, []), (2, [1.0]), (3, [1.0, 2.0, 3.0]), (None, [1e300, -1e300])]
    df = spark.createDataFrame(rows, VECTORS_SCHEMA).selectExpr(
        "*", "1 AS row", "'mine' AS Code"
    )
    codebooks = train_codebooks(df, n_parts=2, n_rounds=1)
    decoded_df = decode_vectors(encode_vectors(df, codebooks), codebooks)
    assert decoded_df.columns == [
        "vec_id",
        "embedding",
        "row",
        "code",
        "error",
        "decoded",
    ]
    (_, error, large_vector), *other_rows = values(
        decoded_df, "vec_id", "error", "decoded"
    )
    assert other_rows == [
        (1, 0, [0, 0, 0, 0]),
        (2, 0, [1, 0, 0, 0]),
        (3, 0, [1, 2, 3, 0]),
    ]
    assert (error, large_vector) == (0, [1e300, -1e300, 0, 0])


def test_encoding_rejects_empty_codebooks_and_oversized_vectors(spark):
    df = spark.createDataFrame([(1, [1.0, 2.0, 3.0])], VECTORS_SCHEMA)
    empty_codebooks = train_codebooks(df.limit(0))
    codebooks_2d = Codebooks(np.zeros((2, 1, 1), np.int64))
    assert encode_vectors(df.limit(0), empty_codebooks).isEmpty()
    with pytest.raises(ValueError, match="codebooks are empty"):
        encode_vectors(df, empty_codebooks)
    with pytest.raises(Exception, match="up to 2 components"):
        encode_vectors(df, codebooks_2d).collect()
    codes_df = spark.createDataFrame([(None,), (b"\0\0",)], "code binary").coalesce(1)
    assert values(decode_vectors(codes_df, codebooks_2d), "decoded") == [None, [0, 0]]
