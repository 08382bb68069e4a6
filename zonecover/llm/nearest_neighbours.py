"""Approximate cosine nearest-neighbour search: multiprobe cross-polytope LSH with exact reranking.

Each vector is hashed to one bucket per hash table, and each query probes its most likely buckets.
Queries and vectors are cogrouped by bucket, with skewed buckets split into blocks on both sides.
The probe count is tuned against brute force, so recall does not depend on the data distribution.

Both inputs have ``vec_id`` and ``embedding`` columns. A row is dropped if its id is null, or if its
vector is null, empty, zero or contains a null or non-finite component. Shorter vectors are treated
as zero-padded. Duplicate rows count once, and other columns are ignored.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from zonecover.arrays import expand_ranges, split_into_lists
from zonecover.llm.cross_polytope import CrossPolytopeHash
from zonecover.operators.joins import broadcast_if_small, lookup
from zonecover.operators.ordering import top_n_per_group
from zonecover.session import repartition_across_cluster
from zonecover.storage.scratch import materialize

N_TABLES = 4
TARGET_RECALL = 0.97
SAMPLE_QUERIES = 256
BLOCK_ROWS = 2048

_SCORES_SCHEMA = "query_id long, vec_id long, score double"
_MAX_MATRIX_CELLS = 1 << 21
# Well above the rounding difference between two summation orders for the same cosine.
_SUMMATION_TOLERANCE = 1e-12


@dataclass(frozen=True)
class VectorIndex:
    """An LSH index of vectors, with the probe count that achieved ``recall`` at ``k``."""

    entries: DataFrame
    hasher: CrossPolytopeHash
    k: int
    n_probes: int
    recall: float


def build_index(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    target_recall: float = TARGET_RECALL,
    n_tables: int = N_TABLES,
    bucket_rows: int = BLOCK_ROWS,
    sample_queries: int = SAMPLE_QUERIES,
    seed: int = 0,
) -> VectorIndex:
    """Index all ``vectors`` and find the minimum probe count that reaches ``target_recall``.

    Recall is measured on at most ``sample_queries`` of the ``queries``, sampled by id hash, against
    a brute-force search of all vectors. For identical vectors only the ``k + 1`` smallest ids are
    indexed, since tie-breaking would exclude the others from every result.
    """
    if k < 1 or not 0 <= target_recall <= 1:
        raise ValueError("k must be positive, and target_recall from 0 to 1")
    valid_vectors = _filter_valid_vectors(vectors).distinct()
    valid_queries = _filter_valid_vectors(queries)
    valid_vectors = materialize(
        top_n_per_group(valid_vectors, ["embedding"], ["vec_id"], k + 1).drop(
            "position"
        )
    )
    n_rows, dimension = valid_vectors.agg(
        F.count("*"), F.max(F.size("embedding"))
    ).first()
    hasher = CrossPolytopeHash(dimension or 1, n_tables, n_rows / bucket_rows, seed)

    sample = (
        valid_queries.orderBy(F.xxhash64("vec_id"), "embedding")
        .limit(sample_queries)
        .toArrow()
    )
    n_probes, recall = _tune_probe_count(
        hasher, sample, _find_exact_neighbours(valid_vectors, sample, k), target_recall
    )
    return VectorIndex(
        _with_buckets(valid_vectors, hasher, 1), hasher, k, n_probes, recall
    )


def find_nearest_neighbours(
    index: VectorIndex, queries: DataFrame, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for each query's top ``k``, excluding its own id.

    The score is the cosine similarity of the original vectors in double precision, with ties broken
    by smaller id. A query with fewer than ``k`` candidates in its buckets falls back to a full scan,
    so it returns fewer rows only if no more vectors exist. Empty inputs produce an empty result.
    """

    def assign_bucket(df: DataFrame, bucket: Column) -> DataFrame:
        return df.select("vec_id", "embedding", bucket.alias("bucket"))

    def search(hashed_queries: DataFrame, bucket: Column) -> DataFrame:
        scores = _search_buckets(
            assign_bucket(hashed_queries, bucket),
            assign_bucket(index.entries, bucket),
            index.k,
            block_rows,
        )
        pairs = scores.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
        return _rank_top_k(pairs, index.k)

    hashed_queries = _with_buckets(
        _filter_valid_vectors(queries), index.hasher, index.n_probes
    )
    results = materialize(search(hashed_queries, F.explode("buckets")))
    complete_ids = results.filter(F.col("rank") == index.k).select("query_id")
    incomplete_queries = materialize(
        hashed_queries.join(complete_ids.toDF("vec_id"), "vec_id", "left_anti")
    )
    if incomplete_queries.isEmpty():
        return results
    return results.join(complete_ids, "query_id", "left_semi").union(
        search(incomplete_queries, F.lit(0))
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall(
        "embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))
    )
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda x: x != 0)
    )
    return vectors.filter(is_valid).select(F.col("vec_id").cast("long"), "embedding")


def _with_buckets(df: DataFrame, hasher: CrossPolytopeHash, n_probes: int) -> DataFrame:
    """Add a ``buckets`` column with ``n_probes`` buckets per hash table, and materialize it."""
    chunk_size = max(1, _MAX_MATRIX_CELLS // (2 * hasher.width * n_probes))

    def hash_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in (
                batch.slice(start, chunk_size)
                for start in range(0, len(batch), chunk_size)
            ):
                buckets = hasher.probes(
                    _to_unit_vectors(chunk["embedding"], hasher.width), n_probes
                )
                lengths = np.full(len(chunk), buckets[0].size)
                yield chunk.append_column(
                    "buckets", split_into_lists(pa.array(buckets.ravel()), lengths)
                )

    schema = StructType([*df.schema, *StructType.fromDDL("buckets array<long>")])
    return materialize(df.mapInArrow(hash_rows, schema))


def _search_buckets(
    queries: DataFrame, vectors: DataFrame, k: int, block_rows: int
) -> DataFrame:
    """Return each query's top ``k`` matches in every block of every ``bucket`` it is assigned to."""

    def count_blocks(df: DataFrame, axis: str) -> DataFrame:
        return df.groupBy("bucket").agg(
            F.ceil(F.count("*") / block_rows).alias(f"n_{axis}")
        )

    cell_keys = ["bucket", "across", "down"]
    block_counts = broadcast_if_small(
        count_blocks(queries, "across").join(count_blocks(vectors, "down"), "bucket")
    )

    def group_by_cell(df: DataFrame, salt_axis: str, replicate_axis: str):
        salted = lookup(df, block_counts, "bucket").withColumns(
            {salt_axis: F.pmod(F.xxhash64("vec_id"), F.col(f"n_{salt_axis}"))}
        )
        salted = salted.withColumn(
            replicate_axis,
            F.explode(F.sequence(F.lit(0), F.col(f"n_{replicate_axis}") - 1)),
        )
        return repartition_across_cluster(
            salted.select(*cell_keys, "vec_id", "embedding"), *cell_keys
        ).groupBy(*cell_keys)

    def rerank(query_block: pa.Table, candidates: pa.Table) -> pa.Table:
        return _select_top_k(query_block, candidates, k)

    cogrouped = group_by_cell(queries, "across", "down").cogroup(
        group_by_cell(vectors, "down", "across")
    )
    return cogrouped.applyInArrow(rerank, _SCORES_SCHEMA)


def _find_exact_neighbours(vectors: DataFrame, sample: pa.Table, k: int) -> pa.Table:
    """Return ``(query_id, embedding)`` for each exact nearest neighbour of the sampled queries."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _select_top_k(sample, pa.table(batch), k).to_batches()

    # Small enough to broadcast: at most k rows per sampled query.
    ground_truth = F.broadcast(
        materialize(_rank_top_k(vectors.mapInArrow(score_batches, _SCORES_SCHEMA), k))
    )
    return (
        vectors.join(ground_truth, "vec_id").select("query_id", "embedding").toArrow()
    )


def _tune_probe_count(
    hasher: CrossPolytopeHash,
    sample: pa.Table,
    ground_truth: pa.Table,
    target_recall: float,
) -> tuple[int, float]:
    """Return the minimum probes per table that reach ``target_recall``, and the recall achieved."""
    if not len(ground_truth):
        return 1, 1.0
    neighbour_buckets = hasher.probes(
        _to_unit_vectors(ground_truth["embedding"].combine_chunks(), hasher.width), 1
    )
    unit_vectors = _to_unit_vectors(sample["embedding"].combine_chunks(), hasher.width)
    query_ids = ground_truth["query_id"].to_numpy()
    max_probes = 1
    while True:
        max_probes = min(8 * max_probes, hasher.n_buckets)
        hits = np.zeros((len(ground_truth), max_probes), bool)
        for query_id, unit_vector in zip(sample["vec_id"].to_pylist(), unit_vectors):
            mask = query_ids == query_id
            hits[mask] |= (
                neighbour_buckets[mask] == hasher.probes(unit_vector[None], max_probes)
            ).any(axis=1)
        recalls = np.logical_or.accumulate(hits, axis=1).mean(axis=0)
        if recalls[-1] >= target_recall:
            probe_idx = int(np.argmax(recalls >= target_recall))
            return probe_idx + 1, float(recalls[probe_idx])


def _select_top_k(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Return the ``k`` nearest candidates for each query.

    Candidates are shortlisted with a matrix product. Its rounding depends on the block shape, so the
    shortlisted pairs are rescored individually, giving a pair the same score in every block.
    """
    query_ids = queries["vec_id"].to_numpy()
    candidate_ids = candidates["vec_id"].to_numpy()
    results = [
        pa.table(
            {
                "query_id": query_ids[:0],
                "vec_id": candidate_ids[:0],
                "score": np.empty(0),
            }
        )
    ]
    if not len(queries) or not len(candidates):
        return results[0]
    query_matrix, query_norms = _rescale_vectors(queries["embedding"].combine_chunks())
    candidate_matrix, candidate_norms = _rescale_vectors(
        candidates["embedding"].combine_chunks()
    )
    width = min(query_matrix.shape[1], candidate_matrix.shape[1])
    query_matrix, candidate_matrix = (
        query_matrix[:, :width],
        candidate_matrix[:, :width],
    )

    chunk_size = max(1, _MAX_MATRIX_CELLS // len(candidate_ids))
    n_best = min(k, len(candidate_ids))
    for start in range(0, len(query_ids), chunk_size):
        chunk = slice(start, start + chunk_size)
        cosines = (
            query_matrix[chunk]
            @ candidate_matrix.T
            / candidate_norms
            / query_norms[chunk, None]
        )
        cosines[query_ids[chunk, None] == candidate_ids] = -np.inf
        cutoffs = (
            np.partition(cosines, -n_best, axis=1)[:, [-n_best]] - _SUMMATION_TOLERANCE
        )
        query_idx, candidate_idx = np.nonzero(cosines > cutoffs)
        query_idx += start
        dot_products = sum(
            query_matrix[query_idx, axis] * candidate_matrix[candidate_idx, axis]
            for axis in range(width)
        )
        scores = dot_products / (
            query_norms[query_idx] * candidate_norms[candidate_idx]
        )
        order = np.lexsort([candidate_ids[candidate_idx], -scores, query_idx])
        top_k = order[np.arange(len(order)) - query_idx.searchsorted(query_idx) < k]
        results.append(
            pa.table(
                [
                    query_ids[query_idx[top_k]],
                    candidate_ids[candidate_idx[top_k]],
                    scores[top_k],
                ],
                results[0].schema,
            )
        )
    return pa.concat_tables(results)


def _rank_top_k(scores: DataFrame, k: int) -> DataFrame:
    top_k = top_n_per_group(scores, ["query_id"], [F.desc("score"), "vec_id"], k)
    return top_k.select(
        "query_id", F.col("position").cast("int").alias("rank"), "vec_id", "score"
    )


def _rescale_vectors(vectors: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the rescaled vectors as a zero-padded matrix, along with their norms.

    Scaling each vector by a power of two preserves cosines and avoids overflow and underflow in
    the sum of squares.
    """
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max()))
    matrix[expand_ranges(np.zeros_like(lengths), lengths)] = (
        vectors.flatten().to_numpy()
    )
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix, np.sqrt(np.cumsum(matrix * matrix, axis=1)[:, -1])


def _to_unit_vectors(vectors: pa.ListArray, width: int) -> np.ndarray:
    """L2-normalize the vectors, then truncate or zero-pad them to the index's ``width``."""
    matrix, norms = _rescale_vectors(vectors)
    unit_vectors = matrix[:, :width] / norms[:, None]
    return np.pad(unit_vectors, [(0, 0), (0, width - unit_vectors.shape[1])])
