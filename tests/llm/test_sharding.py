from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    physical_plan,
    uses_python_udf,
)
from tests.support import values
from zonecover.llm import sharding
from zonecover.llm.sharding import (
    SlotMap,
    SlotTotals,
    build_initial_slot_map,
    rebalance,
    compute_slot_totals,
)


@pytest.fixture(scope="module")
def totals():
    rng = Random(0)
    return SlotTotals((1,) * 4096, tuple(rng.randint(500, 1500) for _ in range(4096)))


def loads(slot_map: SlotMap, totals: SlotTotals) -> list[int]:
    bytes_by_shard = Counter()
    for shard, size in zip(slot_map.shards, totals.n_bytes):
        bytes_by_shard[shard] += size
    assert set(bytes_by_shard) == set(range(slot_map.n_shards))
    return sorted(bytes_by_shard.values())


def moved_bytes_fraction(
    old_map: SlotMap, new_map: SlotMap, totals: SlotTotals
) -> float:
    moved_bytes = (
        size
        for a, b, size in zip(old_map.shards, new_map.shards, totals.n_bytes)
        if a != b
    )
    return sum(moved_bytes) / sum(totals.n_bytes)


def test_shards_are_balanced_with_contiguous_positions(spark):
    df = spark.range(20_000).withColumn("size", F.pmod(F.xxhash64("id"), 100) ** 2)
    slot_totals = compute_slot_totals(df, "id", F.col("size").cast("long"))
    sharded_df = sharding.assign_shard_positions(
        df, "id", build_initial_slot_map(slot_totals, 40), slot_totals
    )
    sizes = Counter()
    positions_by_shard = defaultdict(list)
    for shard, position, size in values(sharded_df, "shard", "position", "size"):
        sizes[shard] += size
        positions_by_shard[shard].append(position)
    assert list(sizes) == list(range(40)) and max(sizes.values()) < 1.001 * min(
        sizes.values()
    )
    assert all(
        positions == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )
    assert (
        not uses_python_udf(sharded_df)
        and physical_plan(sharded_df).count("Exchange") == 1
    )


def test_shard_positions_match_greedy_slot_assignment(spark):
    df = spark.range(500).selectExpr(
        "id", "1 + id * id % 97 size", "xxhash64(string(id)) hash"
    )
    slots = defaultdict(list)
    shards = [[] for _ in range(7)]
    for key, size, key_hash in values(df, *df.columns):
        slots[key_hash % 64].append((key_hash % 64, key, size))

    def total_size(rows: list[tuple]) -> int:
        return sum(size for *_, size in rows)

    for rows in sorted(sorted(slots.values()), key=total_size, reverse=True):
        min(shards, key=total_size).extend(rows)
    slot_totals = compute_slot_totals(df, "id", F.col("size"), n_slots=64)
    sharded_df = sharding.assign_shard_positions(
        df, "id", build_initial_slot_map(slot_totals, 7), slot_totals
    )
    assert values(sharded_df, "shard", "position", "id") == [
        (shard, position, key)
        for shard, rows in enumerate(shards)
        for position, (_, key, _) in enumerate(sorted(rows))
    ]


@pytest.mark.parametrize(
    ("n_shards", "least_share"), [(10, 0), (11, 1 / 11), (8, 2 / 10)]
)
def test_resharding_data_movement_is_near_minimal(totals, n_shards, least_share):
    old_map = build_initial_slot_map(totals, 10)
    new_map = rebalance(old_map, totals, n_shards)
    assert new_map.version == 2
    assert loads(new_map, totals)[-1] <= 1.011 * loads(new_map, totals)[0]
    assert moved_bytes_fraction(old_map, new_map, totals) <= 1.02 * least_share


def test_oversized_slot_gets_dedicated_shard(totals):
    old_map = build_initial_slot_map(totals, 10)
    skewed_totals = SlotTotals(
        totals.n_rows, (sum(totals.n_bytes) // 2, *totals.n_bytes[1:])
    )
    *other_loads, max_load = loads(rebalance(old_map, skewed_totals), skewed_totals)
    assert (
        max_load == skewed_totals.n_bytes[0]
        and other_loads[-1] <= 1.02 * other_loads[0]
    )


def test_slot_map_versions_persist_and_only_reassigned_slots_move(spark, tmp_path):
    df = spark.range(3000)
    maps_dir = tmp_path / "maps"
    slot_totals = compute_slot_totals(df, "id", F.lit(1), n_slots=256)
    old_map = build_initial_slot_map(slot_totals, 3)
    new_map = rebalance(old_map, slot_totals, 4)
    for slot_map in (old_map, new_map):
        slot_map.save(spark, maps_dir)
    with pytest.raises(AnalysisException, match="already exists"):
        old_map.save(spark, maps_dir)
    assert (SlotMap.load(spark, maps_dir, 1), SlotMap.load(spark, maps_dir)) == (
        old_map,
        new_map,
    )

    sharding.write_shards(df, "id", new_map, tmp_path / "shards")
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert values(written_df, "id") == list(range(3000))
    moved_df = sharding.find_moved_rows(df, "id", old_map, new_map)
    assert values(moved_df, "id") == values(written_df.filter("shard = 3"), "id")


def test_handles_edge_cases_duplicates_and_conflicting_columns(spark):
    docs_df = create_documents_df(
        spark, [*EDGE_CASE_TEXTS, *[{"doc_id": None}, {"doc_id": 0}] * 2]
    )
    docs_df = docs_df.withColumns(
        dict.fromkeys(["shard", "virtual_slot", "position"], F.lit("mine"))
    )
    slot_totals = compute_slot_totals(docs_df, "doc_id", F.octet_length("text"))
    sharded_df = sharding.assign_shard_positions(
        docs_df, "doc_id", build_initial_slot_map(slot_totals, 1), slot_totals
    )
    assert sharded_df.columns == docs_df.columns
    assert values(sharded_df, "shard", "position") == [
        (0, n) for n in range(len(EDGE_CASE_TEXTS) + 4)
    ]


def test_empty_input_produces_balanced_slot_map(spark):
    slot_totals = compute_slot_totals(spark.range(0), "id", F.lit(1))
    assert Counter(build_initial_slot_map(slot_totals, 4).shards) == dict.fromkeys(
        range(4), 2048
    )
    with pytest.raises(ValueError, match="from 1 to 8192 shards"):
        build_initial_slot_map(slot_totals, 0)
