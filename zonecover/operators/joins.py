"""Join helpers that handle skewed keys."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NumericType

from zonecover.session import repartition_across_cluster
from zonecover.storage.scratch import materialize

BLOCK_ROWS = 256
MAX_BROADCAST_BYTES = 32 << 20
MAX_PUSHDOWN_RANGES = 256

# Per-row hash table overhead, on top of the column values.
_ROW_OVERHEAD_BYTES = 64


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Materialize and measure ``table``, hinting a broadcast join if small and sort-merge otherwise.

    Spark's size estimate can be far too low for decoded or exploded rows. Adaptive query execution
    (AQE) uses actual sizes, but only after the other side's shuffle write, which is worth avoiding
    when that side contains geometries or payloads.
    """
    table = materialize(table)
    column_sizes = (
        F.coalesce(F.octet_length(F.col(field.name).cast("string")), F.lit(0))
        for field in table.schema
        if not isinstance(field.dataType, NumericType)
    )
    row_bytes = sum(column_sizes, F.lit(_ROW_OVERHEAD_BYTES + 8 * len(table.columns)))
    total_bytes = table.agg(F.sum(row_bytes)).first()[0] or 0
    return table.hint("broadcast" if total_bytes <= MAX_BROADCAST_BYTES else "merge")


def lookup(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join possibly skewed ``rows`` to a lookup ``table`` with one or a few rows per key.

    AQE splits a skewed partition only if both sides come directly from a shuffle, and switches to
    a broadcast only if no downstream operator relies on the join's partitioning. A plain join with
    per-key aggregates meets neither condition. Adding the key's hash to the join keys meets both.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    key_hash = F.xxhash64(
        *(F.col(key).try_cast(rows.schema[key].dataType) for key in join_keys)
    )
    left, right = (side.withColumn("_key_hash", key_hash) for side in (rows, table))
    return left.join(right, [*join_keys, "_key_hash"], how).drop("_key_hash")


def restrict(
    rows: DataFrame, others: DataFrame, on: str | Sequence[str], *, bulky: bool = False
) -> DataFrame:
    """Semi-join ``rows`` to the distinct keys of ``others``. Either side may be skewed.

    Set ``bulky`` when ``rows`` is expensive to shuffle. The keys are then materialized and
    broadcast if small, which usually avoids that shuffle.
    """
    distinct_keys = others.select(on).distinct()
    return lookup(
        rows,
        broadcast_if_small(distinct_keys) if bulky else distinct_keys,
        on,
        "left_semi",
    )


def prefilter_by_keys(rows: DataFrame, keys: DataFrame, on: str) -> DataFrame:
    """Return a superset of the rows whose ``on`` value is in ``keys``, using predicate pushdown.

    A join would scan every row first. Integer keys are covered by at most ``MAX_PUSHDOWN_RANGES``
    ranges, as narrow as that limit allows, so that files and pages can be skipped using their
    statistics. Other key types are not filtered.
    """
    if not isinstance(keys.schema[on].dataType, IntegralType):
        return rows
    for shift in range(0, 64, 4):
        buckets = keys.dropna(subset=on).groupBy(
            F.shiftright(F.col(on).cast("long"), shift)
        )
        ranges = buckets.agg(F.min(on), F.max(on)).take(MAX_PUSHDOWN_RANGES + 1)
        if len(ranges) <= MAX_PUSHDOWN_RANGES:
            break
    merged_ranges: list[list[int]] = []
    for _, lower, upper in sorted(ranges):
        if merged_ranges and merged_ranges[-1][1] + 1 == lower:
            merged_ranges[-1][1] = upper
        else:
            merged_ranges.append([lower, upper])
    predicates = (
        f"(`{on}` >= {lower} AND `{on}` <= {upper})" for lower, upper in merged_ranges
    )
    return rows.filter(" OR ".join(predicates) or "false")


class PairAnnotations(NamedTuple):
    """Values to attach to a subset of the row pairs produced by ``salted_join``.

    ``rows`` has the join columns, the left side's id column, the right side's ``key`` column and
    the ``value`` column. It must be unique by id and key.
    """

    rows: DataFrame
    key: str
    value: str


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    left_id: str,
    right_id: str,
    block_rows: int = BLOCK_ROWS,
    marks: PairAnnotations | None = None,
) -> DataFrame:
    """Inner join on ``on``, salting hot keys on both sides.

    When thousands of maps share one national layer, the join's input is too small for AQE to
    detect skew, yet one key produces most of the output. Each side's rows for a key are therefore
    hashed by id into blocks of about ``block_rows`` rows, and every pair of blocks is joined
    independently. A key that fits in one block is not replicated.

    ``marks`` adds its value column, which is null for unannotated pairs. Each replica of a left row
    carries the annotations for the right block it joins to, so the join output is never shuffled.
    """

    def count_blocks(rows: DataFrame, salt_col: str) -> DataFrame:
        return rows.groupBy(*on).agg(
            F.ceil(F.count("*") / block_rows).alias(f"_n{salt_col}")
        )

    block_counts = count_blocks(left, "_left").join(
        count_blocks(right, "_right"), list(on)
    )
    if marks:
        block_counts = broadcast_if_small(block_counts)
    salted_key = [*on, "_left", "_right"]

    def add_salt(rows: DataFrame, id_col: str, salt_col: str) -> DataFrame:
        return rows.withColumn(
            salt_col, F.pmod(F.xxhash64(id_col), F.col(f"_n{salt_col}"))
        )

    def replicate(salted: DataFrame, other_salt_col: str) -> DataFrame:
        all_salts = F.explode(F.sequence(F.lit(0), F.col(f"_n{other_salt_col}") - 1))
        return salted.withColumn(other_salt_col, all_salts).drop("_n_left", "_n_right")

    right_salted = add_salt(lookup(right, block_counts, on), right_id, "_right")
    left_replicas = replicate(
        add_salt(lookup(left, block_counts, on), left_id, "_left"), "_right"
    )
    # Size estimates ignore replication, so a broadcast based on them would be unsafe.
    right_replicas = repartition_across_cluster(
        replicate(right_salted, "_left"), *salted_key
    ).hint("merge")
    if not marks:
        return (
            repartition_across_cluster(left_replicas, *salted_key)
            .join(right_replicas, salted_key)
            .drop("_left", "_right")
        )

    right_keys = right_salted.select(*on, marks.key, "_right", "_n_left").distinct()
    annotation = F.struct(marks.key, marks.value).alias("_mark")
    salted_annotations = add_salt(
        lookup(marks.rows, right_keys, [*on, marks.key]), left_id, "_left"
    )
    rows_and_annotations = salted_annotations.select(
        *salted_key, left_id, annotation
    ).unionByName(
        left_replicas.select(
            *salted_key, left_id, F.struct(*left.drop(*on).columns).alias("_row")
        ),
        allowMissingColumns=True,
    )
    left_annotated = (
        repartition_across_cluster(rows_and_annotations, *salted_key)
        .groupBy(*salted_key, left_id)
        .agg(
            F.collect_list("_row").alias("_rows"),
            F.collect_list("_mark").alias("_marks"),
        )
        .select(
            *salted_key, F.inline("_rows"), F.map_from_entries("_marks").alias("_marks")
        )
    )
    return (
        left_annotated.join(right_replicas, salted_key)
        .withColumn(marks.value, F.try_element_at("_marks", F.col(marks.key)))
        .drop("_left", "_right", "_marks")
    )
