"""Mix data sources according to target weights, with a cap on the epochs per source.

``plan_mix`` computes each source's target size, and ``with_copy_counts`` turns that plan into a
copy count for each document. The plan has one row per source, so the texts are never shuffled by
source unless there are too many sources to broadcast.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonecover.llm.columns import pack, unpack, split_words
from zonecover.operators.joins import broadcast_if_small, lookup
from zonecover.storage.scratch import materialize

# Bucket by the top 12 bits of the 62-bit sampling hash, so only one bucket per source is sorted.
_BUCKET_SHIFT = 50


def compute_word_counts(documents: DataFrame) -> DataFrame:
    """Materialize word counts as ``(doc_id, source, size)``. Null and empty texts have no words."""
    size = F.size(split_words("text")).cast("long")
    return materialize(documents.select("doc_id", "source", size.alias("size")))


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    volume: float,
    max_epochs: float,
    seed: int = 0,
) -> DataFrame:
    """Allocate ``volume`` times the total size across sources, using ``(source, weight)`` rows.

    Each source is capped at ``max_epochs`` times its size, and the excess is redistributed by
    weight. If all sources are capped, the mix is smaller than requested. Returns each source's
    ``source_size``, ``target``, ``whole_epochs`` and ``draw_limit``. A document gets one extra copy
    if its seeded sampling hash is below ``draw_limit``, which is chosen so that the source is
    within half a document of its target.

    A null source is treated as a regular source, and a null size as 0. Sources with a missing,
    null or non-positive weight contribute nothing, and multiple weights for a source are summed.
    Rows with the same ``doc_id`` are all counted and share one sampling hash. Empty input gives an
    empty plan.
    """
    if volume < 0 or max_epochs <= 0:
        raise ValueError("volume must not be negative, and max_epochs must be positive")
    hashed_docs = sizes.select(
        _null_safe_source_key().alias("key"),
        "source",
        _sampling_hash(F.lit(seed)).alias("draw"),
        F.coalesce("size", F.lit(0)).alias("size"),
    ).withColumn("cell", F.shiftright("draw", _BUCKET_SHIFT))
    buckets = materialize(
        hashed_docs.groupBy("key", "source", "cell").agg(F.sum("size").alias("size"))
    )
    weight = F.sum(F.greatest("weight", F.lit(0))).cast("double").alias("weight")
    sources = (
        buckets.groupBy("key", "source")
        .agg(F.sum("size").alias("source_size"))
        .join(
            weights.groupBy(_null_safe_source_key().alias("key")).agg(weight),
            "key",
            "left",
        )
        .fillna(0.0, "weight")
    )
    epochs = F.coalesce(F.try_divide("target", "source_size"), F.lit(0))
    targets = _allocate_source_targets(
        materialize(sources), volume, max_epochs
    ).withColumn("whole_epochs", F.floor(epochs))
    return targets.join(
        _compute_sampling_thresholds(hashed_docs, buckets, targets), "key", "left"
    ).select(
        "source",
        "weight",
        "source_size",
        "target",
        "whole_epochs",
        F.coalesce("draw_limit", F.lit(0)).alias("draw_limit"),
        F.lit(seed).alias("seed"),
    )


def with_copy_counts(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Add each row's ``copies`` and its source's ``source_size`` and ``target``.

    Rows whose source is not in the plan get a null size and target, and zero copies. Existing
    columns with those names are overwritten, as in ``mix_corpus``, which also overwrites ``epoch``.
    """
    keyed_plan = broadcast_if_small(plan.withColumn("key", _null_safe_source_key()))
    rows = pack(documents, key=_null_safe_source_key(), doc_id=F.col("doc_id"))
    extra_copy = (_sampling_hash(F.col("seed")) < F.col("draw_limit")).cast("long")
    copies = F.coalesce(F.col("whole_epochs") + extra_copy, F.lit(0))
    joined = lookup(rows, keyed_plan, "key", "left").withColumn("copies", copies)
    return unpack(joined, "source_size", "target", "copies")


def mix_corpus(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Return the mixed corpus with one row per document copy, numbered from 1 in ``epoch``."""
    sampled = with_copy_counts(documents, plan).filter(F.col("copies") > 0)
    return sampled.withColumn("epoch", F.explode(F.sequence(F.lit(1), "copies")))


def _allocate_source_targets(
    sources: DataFrame, volume: float, max_epochs: float
) -> DataFrame:
    """Add ``target`` by water-filling: raise the size per weight until no new source is capped."""
    cap = F.col("source_size") * float(max_epochs)
    size_per_weight = 0.0
    while True:
        is_capped = F.col("weight") * size_per_weight >= cap
        remaining_size = F.sum("source_size") * float(volume) - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        uncapped_weight = F.sum(F.when(~is_capped, F.col("weight")))
        next_size_per_weight = sources.agg(
            F.try_divide(remaining_size, uncapped_weight)
        ).first()[0]
        if next_size_per_weight is None or next_size_per_weight <= size_per_weight:
            return sources.withColumn(
                "target", F.least(F.col("weight") * size_per_weight, cap)
            )
        size_per_weight = next_size_per_weight


def _compute_sampling_thresholds(
    hashed_docs: DataFrame, buckets: DataFrame, targets: DataFrame
) -> DataFrame:
    """Find the hash threshold below which each source's documents fill its fractional epoch."""

    def cumulative_size_before(order_col: str) -> Column:
        return F.sum("size").over(Window.partitionBy("key").orderBy(order_col)) - F.col(
            "size"
        )

    partial_epoch_size = F.col("target") - F.col("whole_epochs") * F.col("source_size")
    boundary_buckets = (
        buckets.join(targets, "key")
        .withColumn("missing", partial_epoch_size - cumulative_size_before("cell"))
        .filter((F.col("missing") > 0) & (F.col("missing") <= F.col("size")))
        .select("key", "cell", "missing")
    )
    is_sampled = cumulative_size_before("draw") + F.col("size") / 2 <= F.col("missing")
    min_excluded_hash = F.min(F.when(~F.col("taken"), F.col("draw")))
    return (
        hashed_docs.join(broadcast_if_small(boundary_buckets), ["key", "cell"])
        .groupBy("key", "missing", "draw")
        .agg(F.sum("size").alias("size"))
        .withColumn("taken", is_sampled)
        .groupBy("key")
        .agg(F.coalesce(min_excluded_hash, F.max("draw") + 1).alias("draw_limit"))
    )


def _null_safe_source_key() -> Column:
    """Build a null-safe join key from ``source``."""
    return F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))


def _sampling_hash(seed: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(seed.cast("long"), "doc_id"), 2)
