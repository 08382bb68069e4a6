"""Toxicity scoring with a linear classifier on character n-grams with naive Bayes scaling.

Follows Wang and Manning (2012). An n-gram's log-count ratio measures how much more likely it is in
toxic text than in clean text. Features are scaled by this ratio before fitting a logistic
regression, so regularisation suppresses n-grams that the counts do not support.

N-grams are extracted from the full lowercased text, with each run of whitespace and ASCII
punctuation collapsed to one space, and hashed into about a million buckets (slots).
"""

import json
import string
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from zonecover.arrays import batch_rows
from zonecover.llm.columns import pack, unpack, sanitize_text
from zonecover.llm.workers import limit_arrow_batch_size, broadcast_model
from zonecover.operators.joins import broadcast_if_small, lookup
from zonecover.storage.scratch import materialize, materialize_to_parquet

NGRAM_LENGTHS = range(3, 7)
MAX_FEATURES = 20_000
SAMPLE_ROWS = 100_000
THRESHOLD = 0.7

_BUCKET_BITS = 20
_N_BUCKETS = 1 << _BUCKET_BITS
# An extra bucket that every document increments, giving the per-class totals.
_TOTALS_BUCKET = _N_BUCKETS
_GOLDEN_RATIO = np.uint32(0x9E3779B1)
_BLOCK_CHARACTERS = 1 << 20
_SEPARATORS = (string.punctuation + string.whitespace).encode()
_SEPARATORS_TO_SPACES = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))

_FEATURES_PER_TEXT = 4
# L2 regularisation strength: scales half the squared weight norm relative to the summed loss.
_PENALTY = 1.0
_MAX_ITERATIONS = 60
# Partition count for the steps with bounded input: bucket ranking and model fitting. With more
# partitions, MLlib would shuffle the gradients on every iteration.
_FEW_TASKS = 5


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model over selected n-gram buckets (``slots``), with log-count ratios and weights."""

    slots: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def features(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return sparse features as (indices, values), where each value is ratio * log(1 + count)."""
        counts = np.zeros(len(self.slots) + 1, np.int64)
        for buckets in iter_ngram_buckets(text):
            np.add.at(counts, self._feature_of.take(buckets), 1)
        indices = np.flatnonzero(counts[:-1] > 0)
        return indices, self.ratios[indices] * np.log1p(counts[indices])

    def score(self, text: str) -> float:
        """Return the probability that the text is toxic."""
        indices, values = self.features(text)
        return (1 + np.tanh((values @ self.weights[indices] + self.bias) / 2)) / 2

    def to_json(self) -> str:
        """Serialise the model to JSON so later runs can reproduce its scores without labels."""
        arrays = (self.slots, self.ratios, self.weights)
        return json.dumps([*(array.tolist() for array in arrays), self.bias])

    @classmethod
    def from_json(cls, text: str) -> "ToxicityModel":
        buckets, ratios, weights, bias = json.loads(text)
        return cls(
            np.array(buckets, np.intp), np.array(ratios), np.array(weights), bias
        )

    @cached_property
    def _feature_of(self) -> np.ndarray:
        bucket_to_feature = np.full(_N_BUCKETS, len(self.slots), np.int32)
        bucket_to_feature[self.slots] = np.arange(len(self.slots))
        return bucket_to_feature


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    max_features: int = MAX_FEATURES,
) -> ToxicityModel:
    """Train on each ``text`` whose ``doc_id`` has a ``toxic`` value of 0 or 1 in ``labels``.

    Log-count ratios are computed over all labelled documents. The n-grams that differ most
    significantly between classes become features: four per minority-class document, capped at
    ``max_features``. Weights are fitted on a hash-based sample of at most ``sample_rows`` IDs.

    Null IDs and other label values are ignored, conflicting labels resolve to 1, duplicate
    documents count each time, and null text is treated as empty. If either class is missing, every
    text gets the same score: the toxic fraction with add-one smoothing. Sets the session's Arrow
    batch size via ``workers.limit_arrow_batch_size``.
    """
    limit_arrow_batch_size(documents.sparkSession)
    toxic = F.col("toxic").cast("double")
    valid_labels_df = (
        labels.where(toxic.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(toxic).alias("label"))
    )
    texts_df = documents.select("doc_id", sanitize_text("text").alias("text"))

    def join_texts(labels_df: DataFrame) -> DataFrame:
        return lookup(texts_df, broadcast_if_small(labels_df), "doc_id").select(
            "text", "label"
        )

    valid_labels_df = materialize(
        valid_labels_df.join(documents.select("doc_id").distinct(), "doc_id")
    )
    counts_df = materialize(_count_document_frequencies(join_texts(valid_labels_df)))
    class_totals_df = counts_df.where(F.col("slot") == _TOTALS_BUCKET).select(
        "clean", "toxic"
    )
    n_clean, n_toxic = class_totals_df.first() or (0, 0)
    n_features = min(_FEATURES_PER_TEXT * min(n_clean, n_toxic), max_features)
    buckets, ratios = _select_features(counts_df, n_clean, n_toxic, n_features)
    prior_log_odds = np.log((n_toxic + 1) / (n_clean + 1))
    model = ToxicityModel(buckets, ratios, np.zeros(len(buckets)), prior_log_odds)
    if not len(buckets):
        return model
    sampled_labels_df = valid_labels_df.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        sample_rows
    )
    return _fit_logistic_regression(model, join_texts(sampled_labels_df))


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add a 0-1 ``score`` for the full ``text``, and ``predicted`` (1 if ``score >= threshold``).

    Null or empty text is scored from the model's bias alone, and very long text is hashed in
    blocks. Rows are scored independently without a shuffle, so duplicates are preserved and empty
    input gives empty output. Existing columns with either name are overwritten. Sets the session's
    Arrow batch size via ``workers.limit_arrow_batch_size``.
    """
    limit_arrow_batch_size(documents.sparkSession)
    model_broadcast = broadcast_model(documents.sparkSession, model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(
            [model_broadcast.value.score(text.as_py()) for text in texts], pa.float64()
        )

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on the result.
    scored_df = pack(documents, score=score.asNondeterministic()(sanitize_text("text")))
    predicted = (F.col("score") >= threshold).cast("int")
    return unpack(scored_df.withColumn("predicted", predicted), "score", "predicted")


def iter_ngram_buckets(text: str) -> Iterator[np.ndarray]:
    """Yield the hash bucket of every n-gram, as one array per block of text."""
    normalized = f" {text.lower()} ".encode().translate(_SEPARATORS_TO_SPACES).decode()
    code_points = np.frombuffer(normalized.encode("utf-32-le"), np.uint32)
    code_points = code_points[
        np.append(True, (code_points[1:] != 32) | (code_points[:-1] != 32))
    ]
    for start in range(0, len(code_points), _BLOCK_CHARACTERS):
        block = code_points[start : start + _BLOCK_CHARACTERS + NGRAM_LENGTHS[-1]]
        hashes, ngram_hashes = block * _GOLDEN_RATIO, []
        for length in range(2, NGRAM_LENGTHS.stop):
            hashes = (
                (hashes ^ hashes >> 15)[:-1] + block[length - 1 :]
            ) * _GOLDEN_RATIO
            if length in NGRAM_LENGTHS:
                ngram_hashes.append(hashes[:_BLOCK_CHARACTERS])
        yield (np.concatenate(ngram_hashes) >> (32 - _BUCKET_BITS)).astype(np.intp)


def _count_document_frequencies(labelled_df: DataFrame) -> DataFrame:
    """Count ``clean`` and ``toxic`` documents per ``slot``, shuffling only per-partition sums."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, _N_BUCKETS + 1), np.int32)
        for batch in batches:
            for text, label in zip(batch["text"], batch["label"].to_pylist()):
                class_counts = counts[int(label)]
                class_counts[_get_bucket_indices(text.as_py())] += 1
                class_counts[_TOTALS_BUCKET] += 1
        buckets = np.flatnonzero(counts.any(axis=0)).astype(np.int32)
        yield pa.record_batch(
            {"slot": buckets, "clean": counts[0, buckets], "toxic": counts[1, buckets]}
        )

    partial_counts_df = labelled_df.mapInArrow(
        count_partition, "slot int, clean int, toxic int"
    )
    return partial_counts_df.groupBy("slot").agg(
        *(F.sum(name).alias(name) for name in ("clean", "toxic"))
    )


def _get_bucket_indices(text: str) -> np.ndarray:
    """Return the text's bucket indices. They may repeat, but NumPy's indexed ``+=`` adds only once."""
    blocks = iter_ngram_buckets(text)
    buckets = next(blocks)
    for block_buckets in blocks:
        buckets = np.union1d(buckets, block_buckets)
    return buckets


def _select_features(
    counts_df: DataFrame, n_clean: int, n_toxic: int, n_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``n_features`` buckets by G-test score, and their log-count ratios."""
    if not n_features:
        return np.zeros(0, np.intp), np.zeros(0)
    clean, toxic = F.col("clean"), F.col("toxic")

    def log_likelihood_ratio(clean_count: Column, toxic_count: Column) -> Column:
        pooled_rate = (clean_count + toxic_count) / (n_clean + n_toxic)
        cells = [(clean_count, n_clean), (toxic_count, n_toxic)]
        return sum(
            F.when(n > 0, n * F.log(n / (pooled_rate * class_size))).otherwise(0)
            for n, class_size in cells
        )

    g_score = log_likelihood_ratio(clean, toxic) + log_likelihood_ratio(
        n_clean - clean, n_toxic - toxic
    )
    ratio = F.log((toxic + 1) / (n_toxic + 2)) - F.log((clean + 1) / (n_clean + 2))
    ngram_counts_df = counts_df.where(F.col("slot") != _TOTALS_BUCKET).coalesce(
        _FEW_TASKS
    )
    ranked_df = ngram_counts_df.orderBy(g_score.desc(), "slot")
    top_rows = ranked_df.select("slot", ratio.alias("ratio")).take(n_features)
    return np.array([row.slot for row in top_rows], np.intp), np.array(
        [row.ratio for row in top_rows]
    )


def _fit_logistic_regression(
    model: ToxicityModel, sample_df: DataFrame
) -> ToxicityModel:
    """Return the model with weights and bias fitted by logistic regression on its features."""
    model_broadcast = broadcast_model(sample_df.sparkSession, model)
    schema = StructType().add("label", "double").add("features", VectorUDT())
    arrow_schema = to_arrow_schema(schema)

    def build_example(text: str, label: float) -> dict:
        indices, values = model_broadcast.value.features(text)
        sparse_vector = {
            "type": 0,
            "size": len(model_broadcast.value.slots),
            "indices": indices,
            "values": values,
        }
        return {"label": label, "features": sparse_vector}

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = (
            build_example(**row) for batch in batches for row in batch.to_pylist()
        )
        return batch_rows(
            examples, arrow_schema, lambda row: row["features"]["values"].nbytes
        )

    training_df = materialize_to_parquet(sample_df.mapInArrow(featurize, schema))
    n_rows, n_classes = training_df.agg(F.count("*"), F.count_distinct("label")).first()
    if n_classes < 2:
        return model
    # Standardising the features would undo the naive Bayes scaling.
    estimator = LogisticRegression(
        regParam=_PENALTY / n_rows, standardization=False, maxIter=_MAX_ITERATIONS
    )
    lr_model = estimator.fit(training_df.coalesce(_FEW_TASKS))
    return replace(
        model, weights=lr_model.coefficients.toArray(), bias=lr_model.intercept
    )
