"""Grouping vehicle-days into usage profiles with k-means."""

import json
from collections import defaultdict
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonecover.functions.signals import is_moving, null_if_implausible
from zonecover.operators.timeline import deduplicate_readings
from zonecover.storage.scratch import materialize

FEATURE_COLUMNS = ["driving_share", "charging_share", "soc_level"]
N_SEGMENTS = 4

N_STARTS = 24
# A start has converged once a step lowers its cost by less than this share.
TOLERANCE = 1e-4

# Sums are taken in whole multiples of 2^-53, so they do not depend on the order of the rows. High
# and low bits are added up apart, which leaves room for 30 billion rows.
_FIXED_POINT_SCALE = 2**53
_LOW_BITS = 27

# The centres of each start.
_CentroidsByRun = dict[int, list[list[float]]]


def usage_figures(history: DataFrame) -> DataFrame:
    """Per vehicle and day with a known charge, three figures between 0 and 1."""
    # Decimals add up exactly, so the mean does not depend on how the rows were partitioned.
    soc = null_if_implausible("soc").cast("decimal(18,12)")
    return (
        deduplicate_readings(history)
        .groupBy("vin", F.to_date("ts").alias("day"))
        .agg(
            (F.count_if(is_moving()) / F.count("*")).alias("driving_share"),
            (F.count_if("charging") / F.count("*")).alias("charging_share"),
            (F.avg(soc).cast("double") / 100).alias("soc_level"),
        )
        .filter(F.col("soc_level").isNotNull())
    )


def assign_usage_segments(days: DataFrame, k: int = N_SEGMENTS) -> DataFrame:
    """Add to ``usage_figures`` a ``segment`` from 0, numbered from least to most driving.

    The centres are those of the best of several k-means runs over all rows. The runs advance
    together, one aggregation per step, until each has converged. Their starts are drawn by hashing
    the figures, so the result is the same on any cluster.
    """
    days = materialize(days)
    points = materialize(
        days.groupBy(*FEATURE_COLUMNS).agg(F.count("*").alias("weight"))
    )
    centres = sorted(_fit_best_centroids(points, _starts(points, k), k))
    placed = _replicate_per_run(days, {0: centres}).withColumn(
        "distances", _squared_distances(k)
    )
    return placed.select(*days.columns, _nearest_centroid_index().alias("segment"))


def _starts(points: DataFrame, k: int) -> _CentroidsByRun:
    """Draw centres in proportion to squared distance (Arthur and Vassilvitskii, 2007).

    Every point draws an exponential waiting time at that rate, and the shortest wins.
    """
    centres: _CentroidsByRun = {start: [] for start in range(N_STARTS)}
    odds = F.col("weight") * F.coalesce(F.array_min(_squared_distances(k)), F.lit(1.0))
    draw = (
        F.pmod(
            F.xxhash64("start", F.size("centres"), *FEATURE_COLUMNS), _FIXED_POINT_SCALE
        )
        + 1
    ) / _FIXED_POINT_SCALE
    winner = F.min(F.struct(-F.log(draw) / F.col("odds"), *FEATURE_COLUMNS))
    for _ in range(k):
        running = (
            _replicate_per_run(points, centres)
            .withColumn("odds", odds)
            .filter("odds > 0")
        )
        for start, (_, *point) in running.groupBy("start").agg(winner).collect():
            centres[start].append(point)
    return centres


def _fit_best_centroids(
    points: DataFrame, running: _CentroidsByRun, k: int
) -> list[list[float]]:
    """Take Lloyd steps from all starts, and return the centres with the least final cost."""

    def total(value: Column) -> Column:
        units = (value * _FIXED_POINT_SCALE).cast("long")
        weight = F.col("weight")
        high = F.sum(F.shiftright(units, _LOW_BITS) * weight).cast("decimal(20,0)")
        return high * 2**_LOW_BITS + F.sum(units.bitwiseAND(2**_LOW_BITS - 1) * weight)

    totals = [
        F.sum("weight"),
        total(F.array_min("distances")),
        *map(total, map(F.col, FEATURE_COLUMNS)),
    ]
    distances = _squared_distances(k)
    nearest = _nearest_centroid_index()
    results = dict.fromkeys(running, (inf, []))
    while running:
        assigned = _replicate_per_run(points, running).withColumn(
            "distances", distances
        )
        moved, costs = defaultdict(list), defaultdict(int)
        for group in sorted(assigned.groupBy("start", nearest).agg(*totals).collect()):
            start, _, weight, cost, *sums = map(int, group)
            moved[start].append(
                [value / (weight * _FIXED_POINT_SCALE) for value in sums]
            )
            costs[start] += cost
        improved = [
            start
            for start in moved
            if costs[start] < (1 - TOLERANCE) * results[start][0]
        ]
        running = {start: moved[start] for start in improved}
        results |= {start: (costs[start], moved[start]) for start in moved}
    return min(results.values())[1]


def _replicate_per_run(rows: DataFrame, centres: _CentroidsByRun) -> DataFrame:
    """Repeat the rows with each ``start`` and its ``centres``, taken from one literal."""
    listed = json.dumps(
        [{"start": start, "centres": own} for start, own in centres.items()]
    )
    starts = F.from_json(
        F.lit(listed), "array<struct<start:int,centres:array<array<double>>>>"
    )
    return rows.select("*", F.inline(starts))


def _squared_distances(k: int) -> Column:
    """The squared distance to each of the ``centres``; null where there are fewer than ``k``."""

    def to_centre(number: int) -> Column:
        centre = F.get("centres", number)
        gaps = (F.col(name) - centre[axis] for axis, name in enumerate(FEATURE_COLUMNS))
        return sum(gap * gap for gap in gaps)

    return F.array(*map(to_centre, range(k)))


def _nearest_centroid_index() -> Column:
    return (F.array_position("distances", F.array_min("distances")) - 1).cast("int")
