"""Product quantization (PQ) of embeddings to one byte per subvector.

Components are converted to fixed-point integers and each vector is split into contiguous subvectors
of equal length. Each subspace has a codebook, and a subvector is encoded as the index of its
nearest centroid, found with Orchard's algorithm. All arithmetic is on integers, so results are
deterministic regardless of partitioning or task retries.

Training scans the vectors once per iteration and shuffles only per-centroid partial sums.

Null vectors and vectors with a null or non-finite component are excluded. Shorter vectors,
including empty ones, are zero-padded. Codes and codebooks are exact for components of any finite
magnitude.
"""

import hashlib
import json
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from zonecover.arrays import split_into_lists
from zonecover.llm.columns import pack, unpack
from zonecover.llm.orchard import ArbitraryPrecisionSearch
from zonecover.llm.workers import broadcast_model

N_SUBVECTORS = 8
CODEBOOK_SIZE = 16
N_ITERATIONS = 6
SCALE = 4096

_NON_FINITE_VALUES = [math.nan, math.inf, -math.inf]
_INT64_MAX = 2**63 - 1
# Components below this use int64, as per-batch sums cannot overflow. Larger ones use Python ints.
_DOWNCAST_LIMIT = 2**31
# Partial sums are serialized as digits in this base, as they can overflow any Spark numeric type.
_DIGIT_BASE = 2**62
_DIGITS_SCHEMA = pa.schema(
    {"cell": pa.int64(), "place": pa.int64(), "digit": pa.int64()}
)


@dataclass(frozen=True)
class Codebooks:
    """PQ centroids. ``entries`` has shape (subspace, centroid, dim), in units of ``1 / scale``."""

    entries: np.ndarray
    scale: int = SCALE

    def sha256(self) -> str:
        """Return a fingerprint of the codebooks: the digest of their comma-joined components."""
        return hashlib.sha256(
            ",".join(map(str, self.entries.flat)).encode()
        ).hexdigest()

    def to_json(self) -> str:
        """Serialize to JSON. Store the result with the codes, as it is required to decode them."""
        return json.dumps(
            [self.scale, self.entries.shape, self.entries.ravel().tolist()]
        )

    @classmethod
    def from_json(cls, text: str) -> "Codebooks":
        scale, shape, components = json.loads(text)
        return cls(
            _downcast_if_safe(np.array(components, object).reshape(shape)), scale
        )

    def cut(self, vectors: pa.Array) -> np.ndarray:
        """Split vectors into fixed-point subvectors, with shape (subspace, vector, dim)."""
        n_parts, _, subvector_dim = self.entries.shape
        lengths = vectors.value_lengths().to_numpy()
        if lengths.max(initial=0) > n_parts * subvector_dim:
            raise ValueError(
                f"The codebooks are for vectors of up to {n_parts * subvector_dim} components"
            )
        components = _to_fixed_point(
            vectors.flatten().to_numpy().astype(float), self.scale
        )
        padded = np.zeros((len(vectors), n_parts * subvector_dim), components.dtype)
        padded[np.arange(n_parts * subvector_dim) < lengths[:, None]] = components
        return np.ascontiguousarray(
            padded.reshape(-1, n_parts, subvector_dim).swapaxes(0, 1)
        )


def train_codebooks(
    vectors: DataFrame,
    n_parts: int = N_SUBVECTORS,
    n_entries: int = CODEBOOK_SIZE,
    n_rounds: int = N_ITERATIONS,
    scale: int = SCALE,
) -> Codebooks:
    """Train codebooks on every ``embedding``, initializing from the lowest ``vec_id`` rows.

    Each k-means iteration assigns every subvector to its nearest centroid, breaking ties by lowest
    index, and updates each centroid to the floor of its cluster's mean. Empty clusters keep their
    centroid. Rows are not deduplicated. Initialization breaks id ties by vector and sorts null ids
    last. With fewer than ``n_entries`` vectors, each codebook has one centroid per vector; empty
    input yields empty codebooks.
    """
    if not 1 <= n_entries <= 256:
        raise ValueError(
            "A code has one byte per part, so n_entries must be from 1 to 256"
        )
    valid_vectors = _filter_finite_vectors(vectors.select("vec_id", "embedding"))
    max_dim = valid_vectors.agg(F.max(F.size("embedding"))).first()[0] or 1
    codebooks = Codebooks(
        np.zeros((n_parts, 0, math.ceil(max_dim / n_parts)), np.int64), scale
    )
    seed_rows = valid_vectors.orderBy(F.asc_nulls_last("vec_id"), "embedding").take(
        n_entries
    )
    if not seed_rows:
        return codebooks
    seed_vectors = pa.array(
        [row.embedding for row in seed_rows], pa.list_(pa.float64())
    )
    codebooks = replace(codebooks, entries=codebooks.cut(seed_vectors))
    for _ in range(n_rounds):
        codebooks = _update_centroids(valid_vectors.select("embedding"), codebooks)
    return codebooks


def encode_vectors(vectors: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Add each ``embedding``'s ``code`` (one byte per subvector) and ``error``, without a shuffle.

    The error is the squared distance between the fixed-point vector and its reconstruction, or null
    on int64 overflow. Rows with invalid vectors are dropped, duplicates are kept, and existing
    ``code`` and ``error`` columns are overwritten. Vectors longer than the codebooks support raise
    an error.
    """
    if not codebooks.entries.size and not _filter_finite_vectors(vectors).isEmpty():
        raise ValueError("The codebooks are empty")
    codebooks_bc = broadcast_model(vectors.sparkSession, codebooks)

    @F.arrow_udf("code binary, error long")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        searchers = [
            ArbitraryPrecisionSearch(centroids)
            for centroids in codebooks_bc.value.entries
            if len(centroids)
        ]
        for batch in batches:
            matches = list(
                map(
                    ArbitraryPrecisionSearch.nearest,
                    searchers,
                    codebooks_bc.value.cut(batch),
                )
            )
            indexes = np.stack([match.entry for match in matches], axis=1).astype(
                np.uint8
            )
            codes = pa.array(map(bytes, indexes), pa.binary())
            errors = sum(match.distance.astype(object) for match in matches)
            errors = pa.array(np.where(errors <= _INT64_MAX, errors, None), pa.int64())
            yield pa.StructArray.from_arrays([codes, errors], ["code", "error"])

    encoded = pack(_filter_finite_vectors(vectors), result=encode("embedding")).select(
        "row", "result.*"
    )
    return unpack(encoded, "code", "error")


def decode_vectors(codes: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Add or replace ``decoded``, the vector reconstructed from ``code``. Nulls are preserved."""
    codebooks_bc = broadcast_model(codes.sparkSession, codebooks)

    @F.arrow_udf("array<double>")
    def decode(batch: pa.Array) -> pa.Array:
        centroids = codebooks_bc.value.entries
        scale = codebooks_bc.value.scale
        n_parts, _, subvector_dim = centroids.shape
        indexes = np.frombuffer(b"".join(batch.drop_null().to_pylist()), np.uint8)
        reconstructed = centroids[np.arange(n_parts), indexes.reshape(-1, n_parts)]
        lengths = (
            batch.is_valid().to_numpy(zero_copy_only=False) * n_parts * subvector_dim
        )
        return split_into_lists(
            pa.array(reconstructed.ravel() / scale, pa.float64()), lengths
        )

    decoded = F.when(F.col("code").isNotNull(), decode("code"))
    return unpack(pack(codes, decoded=decoded), "decoded")


def _filter_finite_vectors(vectors: DataFrame) -> DataFrame:
    # arrays_overlap returns null, not false, for a vector containing a null, so it is dropped too.
    return vectors.where(~F.arrays_overlap("embedding", F.lit(_NON_FINITE_VALUES)))


def _to_fixed_point(components: np.ndarray, scale: int) -> np.ndarray:
    """Return ``floor(component * scale)`` for each component."""
    is_large = np.abs(components) >= _DOWNCAST_LIMIT / scale
    fixed_point = np.floor(np.where(is_large, 0, components) * scale).astype(np.int64)
    if is_large.any():
        exact_values = [
            math.floor(Fraction(value) * scale)
            for value in components[is_large].tolist()
        ]
        fixed_point = fixed_point.astype(object)
        fixed_point[is_large] = np.array(exact_values, object)
    return fixed_point


def _downcast_if_safe(integers: np.ndarray) -> np.ndarray:
    return (
        integers.astype(np.int64)
        if np.abs(integers).max(initial=0) < _DOWNCAST_LIMIT
        else integers
    )


def _iter_digits(number: int) -> Iterator[int]:
    """Yield digits in base ``_DIGIT_BASE``, least significant first. The last carries the sign."""
    while abs(number) >= _DIGIT_BASE:
        number, digit = divmod(number, _DIGIT_BASE)
        yield digit
    if number:
        yield number


def _update_centroids(vectors: DataFrame, codebooks: Codebooks) -> Codebooks:
    """Run one k-means iteration, accumulating per-dimension sums and a count for each centroid."""
    n_parts, n_entries, subvector_dim = codebooks.entries.shape
    shape = (n_parts, n_entries, subvector_dim + 1)
    codebooks_bc = broadcast_model(vectors.sparkSession, codebooks)

    def sum_by_centroid(
        searcher: ArbitraryPrecisionSearch, subvectors: np.ndarray
    ) -> np.ndarray:
        labels = searcher.nearest(subvectors).entry
        sums = np.zeros((subvector_dim + 1, n_entries), subvectors.dtype)
        for dim_sums, components in zip(sums, subvectors.T):
            np.add.at(dim_sums, labels, components)
        sums[subvector_dim] = np.bincount(labels, minlength=n_entries)
        return sums.T

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        searchers, totals = list(
            map(ArbitraryPrecisionSearch, codebooks_bc.value.entries)
        ), np.zeros(shape, object)
        for batch in batches:
            totals += np.stack(
                list(map(sum_by_centroid, searchers, codebooks_bc.value.cut(batch[0])))
            )
        digits = [
            {"cell": cell, "place": place, "digit": digit}
            for cell, total in enumerate(totals.flat)
            for place, digit in enumerate(_iter_digits(total))
        ]
        yield pa.RecordBatch.from_pylist(digits, _DIGITS_SCHEMA)

    grouped_digits = vectors.mapInArrow(
        aggregate_partition, from_arrow_schema(_DIGITS_SCHEMA)
    ).groupBy("cell", "place")
    totals = np.zeros(shape, object)
    for cell, place, total in grouped_digits.agg(
        F.sum(F.col("digit").cast("decimal(28,0)"))
    ).collect():
        totals.flat[cell] += int(total) * _DIGIT_BASE**place
    sums, counts = totals[..., :-1], totals[..., -1:]
    means = np.where(counts > 0, sums // np.maximum(counts, 1), codebooks.entries)
    return replace(codebooks, entries=_downcast_if_safe(means))
