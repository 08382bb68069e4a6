"""Size-balanced sharding using a fixed number of virtual slots.

A record's key always hashes to the same slot. Only the small slot-to-shard map changes, so
rebalancing or resizing moves whole slots and leaves all other records in place. The map and the
totals it is built from have one entry per slot, regardless of corpus size.

Null keys are hashed like any other value. Rows with equal keys share a slot, so the key should be
nearly unique. A null size counts as 0, and an empty table produces an evenly distributed map.
Adding ``virtual_slot``, ``shard``, ``old_shard`` or ``position`` overwrites any existing column of
the same name.
"""

import heapq
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

N_SLOTS = 8192


@dataclass(frozen=True)
class SlotTotals:
    """Row and byte counts per slot."""

    n_rows: tuple[int, ...]
    n_bytes: tuple[int, ...]


@dataclass(frozen=True)
class SlotMap:
    """A versioned slot-to-shard assignment, where ``shards[slot]`` is the slot's shard."""

    version: int
    n_shards: int
    shards: tuple[int, ...]

    def save(self, spark: SparkSession, path: str) -> None:
        """Write this version alongside earlier ones. Existing versions are never overwritten."""
        entries_df = spark.range(1, numPartitions=1).select(
            F.lit(self.n_shards).alias("n_shards"),
            F.posexplode(_array_literal(self.shards)).alias("virtual_slot", "shard"),
        )
        entries_df.write.parquet(f"{path}/version={self.version}")

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, version: int | None = None
    ) -> "SlotMap":
        """Load a saved version, defaulting to the latest."""
        entries_df = spark.read.parquet(str(path))
        if version is None:
            version = entries_df.agg(F.max("version")).first()[0]
        rows = entries_df.filter(F.col("version") == version).collect()
        if not rows:
            raise ValueError(f"{path} has no version {version}")
        rows.sort(key=lambda row: row.virtual_slot)
        return cls(version, rows[0].n_shards, tuple(row.shard for row in rows))


def compute_slot_totals(
    df: DataFrame, key: str, size: Column, n_slots: int = N_SLOTS
) -> SlotTotals:
    """Aggregate row and byte counts by slot."""
    n_rows, n_bytes = [0] * n_slots, [0] * n_slots
    totals_df = df.groupBy(_virtual_slot(key, n_slots)).agg(F.count("*"), F.sum(size))
    for slot, row_count, total_bytes in totals_df.collect():
        n_rows[slot], n_bytes[slot] = row_count, total_bytes or 0
    return SlotTotals(tuple(n_rows), tuple(n_bytes))


def build_initial_slot_map(totals: SlotTotals, n_shards: int) -> SlotMap:
    """Build version 1 by assigning each slot, largest first, to the least-loaded shard.

    Ties go to the lower shard number. Empty slots are assigned round-robin to spread future records.
    """
    slot_sizes = totals.n_bytes
    _check_shard_count(n_shards, len(slot_sizes))
    shards = [slot % n_shards for slot in range(len(slot_sizes))]
    _assign_slots_greedily(
        [slot for slot, size in enumerate(slot_sizes) if size],
        slot_sizes,
        shards,
        [0] * n_shards,
    )
    return SlotMap(1, n_shards, tuple(shards))


def rebalance(
    current_map: SlotMap,
    totals: SlotTotals,
    n_shards: int | None = None,
    tolerance: float = 0.01,
) -> SlotMap:
    """Return the next version of the slot map for updated totals or a new shard count.

    Slots from removed shards are reassigned to the remaining ones. Slots then move from the
    most-loaded shard to the least-loaded until their loads differ by at most ``tolerance`` times
    the mean, or no move reduces the gap.
    """
    slot_sizes, n_shards = totals.n_bytes, (
        current_map.n_shards if n_shards is None else n_shards
    )
    _check_shard_count(n_shards, len(slot_sizes))
    if len(slot_sizes) != len(current_map.shards):
        raise ValueError("The number of slots cannot change")
    shards = [
        old_shard if old_shard < n_shards else slot % n_shards
        for slot, old_shard in enumerate(current_map.shards)
    ]
    loads, orphaned_slots = [0] * n_shards, []
    for slot, old_shard in enumerate(current_map.shards):
        if old_shard < n_shards:
            loads[old_shard] += slot_sizes[slot]
        elif slot_sizes[slot]:
            orphaned_slots.append(slot)
    _assign_slots_greedily(orphaned_slots, slot_sizes, shards, loads)

    slots_by_shard: list[set[int]] = [set() for _ in loads]
    for slot, shard in enumerate(shards):
        slots_by_shard[shard].add(slot)
    source_shards = list(range(n_shards))
    allowed_gap = tolerance * sum(slot_sizes) / n_shards
    while source_shards:
        source, target = max(source_shards, key=loads.__getitem__), loads.index(
            min(loads)
        )
        gap = loads[source] - loads[target]
        if gap <= allowed_gap:
            break
        movable_slots = [
            slot for slot in slots_by_shard[source] if 0 < slot_sizes[slot] < gap
        ]
        if not movable_slots:
            source_shards.remove(source)
            continue
        slot = min(
            movable_slots, key=lambda slot: (abs(gap - 2 * slot_sizes[slot]), slot)
        )
        slots_by_shard[source].remove(slot)
        slots_by_shard[target].add(slot)
        loads[source] -= slot_sizes[slot]
        loads[target] += slot_sizes[slot]
        shards[slot] = target
    return SlotMap(current_map.version + 1, n_shards, tuple(shards))


def assign_shards(df: DataFrame, key: str, slot_map: SlotMap) -> DataFrame:
    """Add ``virtual_slot`` and ``shard`` columns without a shuffle or a join."""
    slotted_df = df.withColumn("virtual_slot", _virtual_slot(key, len(slot_map.shards)))
    return slotted_df.withColumn("shard", _lookup_by_slot(slot_map.shards).cast("int"))


def find_moved_rows(
    df: DataFrame, key: str, old_map: SlotMap, new_map: SlotMap
) -> DataFrame:
    """Return rows whose shard differs between two maps, with their ``old_shard`` and ``shard``."""
    sharded_df = assign_shards(df, key, new_map).withColumn(
        "old_shard", _lookup_by_slot(old_map.shards).cast("int")
    )
    return sharded_df.filter(F.col("old_shard") != F.col("shard"))


def assign_shard_positions(
    df: DataFrame, key: str, slot_map: SlotMap, totals: SlotTotals
) -> DataFrame:
    """Assign shards and a contiguous, zero-based ``position`` per shard, ordered by slot and key.

    ``totals`` must be computed from ``df``. They provide each slot's starting offset, so rows are
    sorted per slot and no task has to process a whole shard. Equal keys get adjacent positions.
    """
    shard_row_counts = [0] * slot_map.n_shards
    slot_offsets = []
    for shard, n_rows in zip(slot_map.shards, totals.n_rows, strict=True):
        slot_offsets.append(shard_row_counts[shard])
        shard_row_counts[shard] += n_rows
    position_in_slot = (
        F.row_number().over(Window.partitionBy("virtual_slot").orderBy(key)) - 1
    )
    return assign_shards(df, key, slot_map).withColumn(
        "position", _lookup_by_slot(slot_offsets) + position_in_slot
    )


def write_shards(df: DataFrame, key: str, slot_map: SlotMap, path: str) -> None:
    """Write Parquet partitioned by ``shard``. Large shards are split across multiple tasks."""
    sharded_df = assign_shards(df, key, slot_map).repartitionByRange(
        "shard", "virtual_slot", key
    )
    sharded_df.sortWithinPartitions("shard", "virtual_slot", key).write.parquet(
        str(path), partitionBy="shard"
    )


def _assign_slots_greedily(
    slots: list[int], slot_sizes: Sequence[int], shards: list[int], loads: list[int]
) -> None:
    """Assign slots, largest first, to the least-loaded shard, mutating ``shards`` and ``loads``."""
    load_heap = sorted((load, shard) for shard, load in enumerate(loads))
    for slot in sorted(slots, key=lambda slot: -slot_sizes[slot]):
        shard = shards[slot] = load_heap[0][1]
        loads[shard] += slot_sizes[slot]
        heapq.heapreplace(load_heap, (loads[shard], shard))


def _check_shard_count(n_shards: int, n_slots: int) -> None:
    if not 1 <= n_shards <= n_slots:
        raise ValueError(f"There must be from 1 to {n_slots} shards, not {n_shards}")


def _virtual_slot(key: str, n_slots: int) -> Column:
    """Hash the key to a slot, casting to string so that widening its type does not move records."""
    return F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(n_slots)).cast("int")


def _lookup_by_slot(values: Sequence[int]) -> Column:
    return _array_literal(values)[F.col("virtual_slot")]


def _array_literal(values: Sequence[int]) -> Column:
    """Build an array literal. Sending the JVM one string is far faster than thousands of numbers."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<long>")
