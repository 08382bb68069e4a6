"""Validate approximate reports against exact results."""

from collections import defaultdict
from itertools import combinations
from math import ceil, floor
from random import Random

import pytest

from tests.support import assert_same_rows, collect_records, run_sql
from zonecover.operators.intake import estimate_active_vehicles
from zonecover.operators.similarity import find_similar_maps
from zonecover.plans import intake, requests, sql

EXACT = sql.load_baseline_statements()


def all_similar_pairs(selection: list[tuple]) -> list[dict]:
    zones = defaultdict(set)
    for map_id, *zone in selection:
        zones[map_id].add(tuple(zone))
    return [
        {"map_a": a, "map_b": b, "n_shared": n_shared, "similarity": similarity}
        for a, b in combinations(
            sorted(key for key in zones if len(zones[key]) >= 5), 2
        )
        if (
            similarity := (n_shared := len(zones[a] & zones[b]))
            / len(zones[a] | zones[b])
        )
        >= 0.8
    ]


def test_active_vehicles(spark, data_dir):
    estimates_df = intake.approx_active_vehicles(spark, str(data_dir))
    assert_same_rows(estimates_df, run_sql(data_dir, EXACT["active_vehicle_counts"]))


def test_active_vehicles_within_tolerance_for_large_fleet(spark):
    readings_df = spark.range(1_000_000).selectExpr(
        "string(id % 100000 + id DIV 100000 * 10000) AS vin",
        "make_timestamp_ntz(2025, 3, 1 + id DIV 100000, 0, 0, 0) AS ts",
    )
    for day, daily_count, weekly_count in estimate_active_vehicles(
        readings_df
    ).collect():
        assert daily_count == pytest.approx(100_000, rel=0.03)
        assert weekly_count == pytest.approx(
            90_000 + 10_000 * min(day.day, 7), rel=0.03
        )


def test_delay_quantiles(spark, data_dir):
    delays_by_day = {
        row["day"]: row["delays"] for row in run_sql(data_dir, EXACT["sorted_delays"])
    }
    estimates = collect_records(intake.approx_delay_quantiles(spark, str(data_dir)))
    assert sorted(row["day"] for row in estimates) == sorted(delays_by_day)
    for row in estimates:
        delays = delays_by_day[row["day"]]
        assert row["n_messages"] == len(delays)
        for name, q in {"p50": 0.5, "p95": 0.95, "p99": 0.99}.items():
            min_rank = max(floor((q - 0.005) * len(delays)), 1)
            max_rank = ceil((q + 0.005) * len(delays))
            assert delays[min_rank - 1] <= row[name] <= delays[max_rank - 1]


def test_requested_codes(spark, data_dir):
    estimates_df = requests.approx_requested_codes(spark, str(data_dir))
    assert_same_rows(estimates_df, run_sql(data_dir, EXACT["requested_code_counts"]))


def test_similar_maps(spark, data_dir):
    expected = run_sql(data_dir, EXACT["all_similar_maps"])
    assert_same_rows(requests.similar_maps(spark, str(data_dir)), expected)


def test_similar_maps_precision_and_recall_on_near_duplicates(spark):
    rng, selection = Random(0), []
    base_maps = [rng.sample(range(96), size) for size in (4, 5, 6, 10, 20, 40) * 5]
    for map_id, codes in enumerate(rng.choices(base_maps, k=400)):
        perturbed_codes = {
            *codes[rng.randint(0, 2) :],
            *rng.sample(range(96), rng.randint(0, 1)),
        }
        selection += [
            (map_id, map_id % 2, "dept", str(code)) for code in perturbed_codes
        ]
    selection_df = spark.createDataFrame(
        selection, ["map_id", "layer_id", "map_mode", "code"]
    )

    actual = collect_records(find_similar_maps(selection_df))
    expected = all_similar_pairs(selection)
    missed = [pair for pair in expected if pair not in actual]
    assert len(expected) > 400 and len(actual) == len(expected) - len(missed)
    assert len(missed) <= len(expected) / 100 and all(
        pair["similarity"] < 1 for pair in missed
    )
