"""Near-duplicate detection using min-max hash LSH, verified on full shingle sets.

Two documents *match* if the Jaccard similarity of their shingle sets meets the threshold. Duplicate
groups are the connected components of the match graph. No step enumerates all pairs in a bucket:

1. Documents with identical shingle sets are collapsed to one representative.
2. Each LSH bucket uses its most central member as the *anchor*, and the members of all of an
   anchor's buckets form its *star* graph. Each document is compared with its most central anchor.
   This resolves nearly all groups, regardless of size, with one comparison per member.
3. A star that still spans multiple groups may contain further matches. Members that share too few
   shingles with other groups are pruned by a count filter. The rest are compared exactly, one pair
   of blocks at a time, and each task emits only the groups to merge. Overlapping stars, as produced
   by templated texts, are merged for comparison if that shuffles fewer shingle sets.

The resulting groups cover every match that an all-pairs comparison within each bucket would find.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonecover.arrays import split_into_lists
from zonecover.llm.columns import pack, unpack, sanitize_text
from zonecover.llm.min_max_hash import N_PERMUTATIONS, MinMaxHash, iter_shingle_sets
from zonecover.llm.workers import limit_arrow_batch_size, slices
from zonecover.operators.graphs import connected_components
from zonecover.operators.joins import broadcast_if_small, lookup, restrict
from zonecover.operators.ordering import top_n_per_group
from zonecover.session import repartition_across_cluster
from zonecover.storage.scratch import materialize

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
DOCUMENTS_PER_BLOCK = 512

_SLICE_BYTES = 2 << 20
# When sizing blocks, this many shingles count as one additional document.
_SHINGLES_PER_PLACE = 2048
_MAX_MATRIX_CELLS = 1 << 22


def find_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_PERCENT,
    permutations: int = N_PERMUTATIONS,
    block_documents: int = DOCUMENTS_PER_BLOCK,
) -> DataFrame:
    """Group near-duplicate documents and return ``(doc_id, n_shingles, component_id, kept)``.

    The smallest ``doc_id`` in each group is its ``component_id`` and is marked ``kept``. Whole
    texts are shingled, and the ``percent`` threshold is inclusive. A pair at the threshold shares
    no bucket with a probability below 1 in 100,000, which drops quickly as similarity increases.

    Null, empty and blank texts have no shingles and never match. Rows are deduplicated by
    ``doc_id``, keeping the text that sorts last, and rows with a null ``doc_id`` are dropped.
    Other columns are ignored, and empty input gives empty output. Sets the session's Arrow batch
    size through ``workers.limit_arrow_batch_size``.
    """
    if shingle_words < 1 or not 0 < percent <= 100:
        raise ValueError(
            "shingle_words must be positive, and percent above 0 and at most 100"
        )
    texts = (
        _deduplicate_by_id(documents.select("doc_id", "text"))
        .filter(F.col("doc_id").isNotNull())
        .select(F.col("doc_id").cast("long"), sanitize_text("row.text").alias("text"))
    )
    hasher = MinMaxHash(percent / 100, permutations)
    signatures = _derive_shingle_columns(
        texts,
        shingle_words,
        "n_shingles long, digest binary, buckets array<long>",
        lambda sets: {
            "n_shingles": [len(shingles) for shingles in sets],
            "digest": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
            "buckets": _to_list_array([hasher.buckets(shingles) for shingles in sets]),
        },
    )
    by_digest = signatures.filter(F.col("n_shingles") > 0).groupBy("digest")
    stars = _stars(
        by_digest.agg(
            F.min("doc_id").alias("doc_id"), F.first("buckets").alias("buckets")
        )
    )

    star_doc_ids = stars.select(F.explode(F.array("doc_id", "anchor")).alias("doc_id"))
    sets = _derive_shingle_columns(
        restrict(texts, star_doc_ids, "doc_id", bulky=True),
        shingle_words,
        "shingles array<long>",
        lambda sets: {"shingles": _to_list_array(sets)},
    )
    groups = _find_components(_confirmed(stars.filter("best"), sets, percent))

    doc_groups = lookup(
        signatures.drop("buckets"),
        by_digest.agg(F.min("doc_id").alias("original")),
        "digest",
        "left",
    ).select(
        "doc_id", "n_shingles", F.coalesce("original", "doc_id").alias("component_id")
    )
    doc_groups = _relabel_nodes(doc_groups, "component_id", groups)
    candidates = _find_candidate_members(stars, sets, groups, percent)
    if not candidates.isEmpty():
        block_assignments = _choose_block_assignments(candidates, block_documents)
        merged_groups = _find_components(
            _links_between_groups(block_assignments, sets, percent)
        )
        doc_groups = _relabel_nodes(doc_groups, "component_id", merged_groups)
    return doc_groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_PERCENT,
) -> DataFrame:
    """Keep one full row per ``find_duplicate_groups`` group, and all rows with null ``doc_id``."""
    duplicates = find_duplicate_groups(documents, shingle_words, percent).filter(
        ~F.col("kept")
    )
    ids_to_drop = broadcast_if_small(duplicates.select("doc_id"))
    return unpack(
        _deduplicate_by_id(documents).join(ids_to_drop, "doc_id", "left_anti")
    )


def _deduplicate_by_id(documents: DataFrame) -> DataFrame:
    """Return packed rows deduplicated by non-null ``doc_id``, shuffling only the duplicates."""
    rows = pack(documents, doc_id=F.col("doc_id"))
    duplicate_ids = (
        rows.groupBy("doc_id")
        .count()
        .filter(F.col("count") > 1)
        .select("doc_id")
        .dropna()
    )
    if duplicate_ids.isEmpty():
        return rows
    duplicate_ids = broadcast_if_small(duplicate_ids)
    duplicate_rows = rows.join(duplicate_ids, "doc_id", "left_semi")
    deduplicated = top_n_per_group(
        duplicate_rows, ["doc_id"], [F.desc("row.text")], 1
    ).drop("position")
    return rows.join(duplicate_ids, "doc_id", "left_anti").unionByName(deduplicated)


def _derive_shingle_columns(
    texts: DataFrame,
    shingle_words: int,
    columns_ddl: str,
    derive: Callable[[list[np.ndarray]], dict],
) -> DataFrame:
    """Materialize each ``doc_id`` with the columns that ``derive`` computes from its shingles."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, pc.binary_length(batch["text"]), _SLICE_BYTES):
                derived = derive(list(iter_shingle_sets(rows["text"], shingle_words)))
                yield pa.record_batch({"doc_id": rows["doc_id"], **derived})

    limit_arrow_batch_size(texts.sparkSession)
    return materialize(texts.mapInArrow(process_batches, f"doc_id long, {columns_ddl}"))


def _stars(signatures: DataFrame) -> DataFrame:
    """Return distinct ``(anchor, doc_id)`` edges, flagging each document's ``best`` anchor.

    Documents are ranked by centrality, measured as the total size of their shared buckets.
    """
    doc_buckets = signatures.select("doc_id", F.explode("buckets").alias("bucket"))
    shared_buckets = doc_buckets.groupBy("bucket").count().filter(F.col("count") > 1)
    doc_window = Window.partitionBy("doc_id")
    rank = F.struct(-F.sum("count").over(doc_window), "doc_id").alias("rank")
    members = materialize(
        lookup(doc_buckets, shared_buckets, "bucket").select("bucket", rank)
    )
    anchors = members.groupBy("bucket").agg(F.min("rank").alias("top"))
    return materialize(
        lookup(members, anchors, "bucket")
        .filter(F.col("rank") != F.col("top"))
        .groupBy(F.col("rank.doc_id").alias("doc_id"))
        .agg(F.sort_array(F.collect_set("top")).alias("tops"))
        .select("doc_id", F.posexplode("tops.doc_id").alias("place", "anchor"))
        .select("anchor", "doc_id", (F.col("place") == 0).alias("best"))
    )


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return the ``(anchor, doc_id)`` pairs whose exact Jaccard similarity meets the threshold."""
    with_doc_set = lookup(pairs, sets, "doc_id")
    with_both_sets = lookup(
        with_doc_set, sets.toDF("anchor", "anchor_shingles"), "anchor"
    )
    overlap = F.size(F.array_intersect("shingles", "anchor_shingles")).cast("long")
    size_sum = F.size("shingles").cast("long") + F.size("anchor_shingles")
    return with_both_sets.filter(
        _meets_jaccard_threshold(overlap, size_sum, percent)
    ).select("anchor", "doc_id")


def _find_candidate_members(
    stars: DataFrame, sets: DataFrame, groups: DataFrame, percent: int
) -> DataFrame:
    """Return the members that could still match a document from another group in the same star."""

    def filter_multi_group_stars(members: DataFrame) -> DataFrame:
        summary = members.groupBy("anchor").agg(
            (F.min("group") < F.max("group")).alias("divided")
        )
        return materialize(
            lookup(members, summary.filter("divided"), "anchor", "left_semi")
        )

    # Include the anchor itself unless it has already been compared with every member of its star.
    unresolved_anchors = (
        stars.filter(~F.col("best")).select("anchor", "anchor").distinct()
    )
    members = stars.drop("best").union(unresolved_anchors)
    members = members.withColumns(
        {"group": F.col("doc_id"), "anchor_group": F.col("anchor")}
    )
    members = _relabel_nodes(
        _relabel_nodes(members, "group", groups), "anchor_group", groups
    )
    members = filter_multi_group_stars(materialize(members))
    if members.isEmpty():
        return members

    # Only shingles that occur in multiple groups can contribute to cross-group overlap.
    shingles = sets.join(
        broadcast_if_small(members.select("doc_id", "group").distinct()), "doc_id"
    ).select(
        "doc_id",
        "group",
        F.size("shingles").alias("n"),
        F.explode("shingles").alias("hash"),
    )
    shingle_flags = shingles.groupBy("hash").agg(
        (F.min("group") < F.max("group")).alias("widespread")
    )
    overlap_bounds = (
        lookup(shingles, shingle_flags.filter("widespread"), "hash", "left_semi")
        .groupBy("doc_id", F.col("n").cast("long").alias("n"))
        .agg(F.count("*").alias("most_overlap"))
        .filter(100 * F.col("most_overlap") >= percent * F.col("n"))
    )
    candidates = materialize(members.join(overlap_bounds, "doc_id"))
    min_sizes = candidates.groupBy("anchor").agg(F.min("n").alias("least_n"))
    can_match = _meets_jaccard_threshold(
        F.col("most_overlap"), F.col("n") + F.col("least_n"), percent
    )
    return filter_multi_group_stars(
        lookup(candidates, min_sizes, "anchor").filter(can_match)
    )


def _choose_block_assignments(candidates: DataFrame, block_documents: int) -> DataFrame:
    """Choose the cheaper ``_assign_blocks`` result for each cluster of overlapping stars.

    The stars are kept separate unless merging them replicates fewer shingle sets.
    """
    clusters = _find_components(candidates.select("anchor", "doc_id"))
    separate_stars = candidates.withColumn("cluster", F.col("anchor"))
    separate_stars = materialize(_relabel_nodes(separate_stars, "cluster", clusters))
    members = separate_stars.select("cluster", "doc_id", "group", "n").distinct()
    largest_group = F.max_by("group", F.struct("count", "group")).alias("anchor_group")
    anchor_groups = (
        members.groupBy("cluster", "group")
        .count()
        .groupBy("cluster")
        .agg(largest_group)
    )
    merged_stars = lookup(members, anchor_groups, "cluster").withColumn(
        "anchor", F.col("cluster")
    )

    options = materialize(
        _assign_blocks(separate_stars, block_documents)
        .withColumn("as_one", F.lit(False))
        .union(
            _assign_blocks(merged_stars, block_documents).withColumn(
                "as_one", F.lit(True)
            )
        )
    )
    extra_copies = F.sum(F.when(F.col("as_one"), 1).otherwise(-1) * F.col("n_met"))
    choices = options.groupBy("cluster").agg((extra_copies < 0).alias("as_one"))
    return lookup(options, choices, ["cluster", "as_one"], "left_semi").drop(
        "cluster", "as_one"
    )


def _assign_blocks(candidates: DataFrame, block_documents: int) -> DataFrame:
    """Assign each member a ``block`` in its star and count the blocks to compare it with.

    Members outside the anchor's group go in the first blocks and are compared with every block.
    The anchor's group may be very large, so its blocks are not compared with each other.
    """
    is_outer = F.col("group") != F.col("anchor_group")

    def count_blocks(condition: Column) -> Column:
        doc_weight = F.when(condition, 1 + F.col("n") / _SHINGLES_PER_PLACE).otherwise(
            0
        )
        return F.ceil(F.sum(doc_weight) / block_documents)

    block_counts = candidates.groupBy("anchor").agg(
        count_blocks(is_outer).alias("n_outer"),
        count_blocks(~is_outer).alias("n_inner"),
    )
    doc_hash = F.xxhash64("doc_id")
    n_outer = F.col("n_outer")
    n_inner = F.col("n_inner")
    block = F.when(is_outer, F.pmod(doc_hash, n_outer)).otherwise(
        n_outer + F.pmod(doc_hash, n_inner)
    )
    n_compared_blocks = F.when(is_outer, n_outer + n_inner).otherwise(n_outer)
    return lookup(candidates, block_counts, "anchor").select(
        "cluster",
        "doc_id",
        "anchor",
        "group",
        block.alias("block"),
        n_compared_blocks.alias("n_met"),
    )


def _links_between_groups(seats: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return edges between groups connected by matches within a star.

    ``seats`` holds the block assignments from ``_choose_block_assignments``.
    """
    block_pairs = (
        sets.join(broadcast_if_small(seats), "doc_id")
        .withColumn("met", F.explode(F.sequence(F.lit(0), F.col("n_met") - 1)))
        .withColumns(
            {"low": F.least("block", "met"), "high": F.greatest("block", "met")}
        )
        .select("anchor", "low", "high", "group", "shingles")
    )

    def merge_groups(members: pa.Table) -> pa.Table:
        overlaps, sizes = _compute_intersection_sizes(
            members["shingles"].combine_chunks()
        )
        adjacency = _meets_jaccard_threshold(overlaps, sizes + sizes[:, None], percent)
        groups = labels = members["group"].to_numpy()
        while (
            (min_labels := np.where(adjacency, labels, labels[:, None]).min(axis=1))
            < labels
        ).any():
            labels = min_labels
        edges = np.unique(np.column_stack([groups, labels])[groups != labels], axis=0)
        return pa.table({"a": edges[:, 0], "b": edges[:, 1]})

    keys = ["anchor", "low", "high"]
    return (
        repartition_across_cluster(block_pairs, *keys)
        .groupBy(*keys)
        .applyInArrow(merge_groups, "a long, b long")
    )


def _compute_intersection_sizes(sets: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairwise intersection sizes (valid off the diagonal only) and each set's size."""
    sizes = sets.value_lengths().to_numpy().astype(np.int64)
    row_idx = np.repeat(np.arange(len(sizes)), sizes)
    _, shingle_ids, counts = np.unique(
        sets.flatten(), return_inverse=True, return_counts=True
    )
    is_shared = counts > 1
    row_idx = row_idx[is_shared[shingle_ids]]
    col_idx = (np.cumsum(is_shared) - 1)[shingle_ids[is_shared[shingle_ids]]]

    overlaps = np.zeros((len(sizes), len(sizes)), np.int64)
    n_columns = int(is_shared.sum())
    chunk_width = _MAX_MATRIX_CELLS // len(sizes)
    for start in range(0, n_columns, chunk_width):
        in_chunk = (col_idx >= start) & (col_idx < start + chunk_width)
        incidence = np.zeros(
            (len(sizes), min(chunk_width, n_columns - start)), np.float32
        )
        incidence[row_idx[in_chunk], col_idx[in_chunk] - start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    return overlaps, sizes


def _meets_jaccard_threshold(overlap, size_sum, percent: int):
    """Check the Jaccard threshold on columns or arrays using integer arithmetic.

    The union size is ``size_sum - overlap``.
    """
    return (100 + percent) * overlap >= percent * size_sum


def _find_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for all but the smallest node of each connected component."""
    graph_edges = materialize(edges.toDF("a", "b").withColumn("graph", F.lit(0)))
    labels = connected_components(graph_edges).filter("node != component")
    return broadcast_if_small(labels.select("node", "component"))


def _relabel_nodes(df: DataFrame, name: str, components: DataFrame) -> DataFrame:
    """Replace the node in column ``name`` with its component."""
    joined = df.join(components.toDF(name, "component"), name, "left")
    return joined.withColumn(name, F.coalesce("component", name)).select(*df.columns)


def _to_list_array(arrays: list[np.ndarray]) -> pa.ListArray:
    return split_into_lists(
        pa.array(np.concatenate(arrays)), np.array([len(array) for array in arrays])
    )
