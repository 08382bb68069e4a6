import math
from collections import Counter, defaultdict
from itertools import pairwise, product
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.support import (
    read_table,
    collect_records,
    ring,
    shape,
    square,
    table,
    values,
    write_tables,
)
from zonecover.functions.geometry import signed_area
from zonecover.operators.containment import locate_points
from zonecover.operators.dissolve import dissolve
from zonecover.plans.layers import dissolve_departments, simplify_outlines
from zonecover.storage.output import Output


def rings_of(feature: dict) -> tuple[tuple[complex, ...], ...]:
    rings = (feature["geom"] or {}).get("rings") or []
    return tuple(
        tuple(complex(point["x"], point["y"]) for point in points) for points in rings
    )


def edges_of(rings) -> Counter:
    edges = (edge for points in rings for edge in pairwise(points + points[:1]))
    return Counter(frozenset(edge) for edge in edges if edge[0] != edge[1])


def distance(point: complex, start: complex, end: complex) -> float:
    segment, offset = end - start, point - start
    projection = (
        (offset.real * segment.real + offset.imag * segment.imag) / abs(segment) ** 2
        if segment
        else 0
    )
    return abs(offset - segment * min(max(projection, 0), 1))


def douglas_peucker_count(points, tolerance: float) -> int:
    distances = [
        (distance(p, points[0], points[-1]), i) for i, p in enumerate(points[1:-1], 1)
    ]
    max_distance, split_idx = max(distances, default=(0, 0))
    if max_distance <= tolerance:
        return min(len(points), 2)
    return (
        sum(
            douglas_peucker_count(half, tolerance)
            for half in (points[: split_idx + 1], points[split_idx:])
        )
        - 1
    )


def check_simplified(spark, data_dir, output_dir):
    features = {row["feature_id"]: row for row in read_table(data_dir, "zone_features")}
    points_by_layer = defaultdict(list)
    for feature in features.values():
        points_by_layer[feature["layer_id"]] += sum(rings_of(feature), ())
    extents = {
        layer_id: max(
            max(axis) - min(axis) for axis in zip(*((p.real, p.imag) for p in points))
        )
        for layer_id, points in points_by_layer.items()
        if points
    }

    rows = collect_records(simplify_outlines(spark, str(data_dir), output_dir))
    written = {
        row["feature_id"]: row
        for row in collect_records(Output(spark, output_dir).read("features"))
    }
    assert len(rows) == sum(len(rings_of(feature)) for feature in features.values())
    assert written.keys() == features.keys()
    for row in rows:
        feature, kept_positions, tolerance = (
            features[row["feature_id"]],
            row["kept"],
            row["max_error"],
        )
        points = rings_of(feature)[row["ring_no"] - 1]
        assert tolerance == extents[feature["layer_id"]] / 7200
        assert kept_positions == sorted(set(kept_positions))
        assert (kept_positions[0], kept_positions[-1], row["n_points"]) == (
            1,
            len(points),
            len(points),
        )
        assert (
            min(4, len(points))
            <= len(kept_positions)
            <= 4 + 1.5 * douglas_peucker_count(points, tolerance)
        )
        for start, end in pairwise(kept_positions):
            assert all(
                distance(p, points[start - 1], points[end - 1]) <= tolerance
                for p in points[start:end]
            )
        simplified = rings_of(written[row["feature_id"]])[row["ring_no"] - 1]
        assert simplified == tuple(points[position - 1] for position in kept_positions)


def test_simplified_rings_stay_within_pixel_tolerance(spark, data_dir, tmp_path):
    check_simplified(spark, data_dir, tmp_path)


def test_simplification_handles_subpixel_to_large_rings(spark, tmp_path):
    rng = Random(0)

    def make_noisy_ellipse(radius: float, n_points: int, y_scale: float) -> list[dict]:
        angles = [2 * math.pi * i / n_points for i in range(n_points)]
        radii = [radius * rng.uniform(0.98, 1) for _ in angles]
        points = [
            (r * math.sin(a), r * math.cos(a) * y_scale) for r, a in zip(radii, angles)
        ]
        return ring(*points, points[0])

    rings = [
        make_noisy_ellipse(*params)
        for params in product([1e-3, 0.4, 1, 3, 3600], [5, 40, 3000], [1, 0.01])
    ]
    rings += [ring(*[(1, 1)] * 9), ring(*((x, 0) for x in range(50)))]
    features = [
        {"feature_id": n, "layer_id": 1, "geom": shape(r)} for n, r in enumerate(rings)
    ]
    check_simplified(
        spark, write_tables(tmp_path / "in", zone_features=features), tmp_path / "out"
    )


def test_department_rings_are_closed_and_match_boundary_edges(
    spark, data_dir, tmp_path
):
    shapes_by_department = defaultdict(set)
    for feature in read_table(data_dir, "zone_features"):
        shapes_by_department[feature["layer_id"], feature["dep"]].add(rings_of(feature))

    boundary_edges = {
        key: Counter(
            edge for edge, n in sum(map(edges_of, shapes), Counter()).items() if n % 2
        )
        for key, shapes in shapes_by_department.items()
        if key[1] is not None
    }

    dissolve_departments(spark, str(data_dir), tmp_path)
    actual_edges = defaultdict(Counter)
    for polygon in collect_records(Output(spark, tmp_path).read("departments")):
        rings = rings_of(polygon)
        assert all(points[0] == points[-1] and len(points) >= 4 for points in rings)
        actual_edges[polygon["layer_id"], polygon["dep"]] += edges_of(rings)
    assert actual_edges and actual_edges == {
        key: edges for key, edges in boundary_edges.items() if edges
    }


def test_dissolve_assigns_hole_to_outer_ring_with_opposite_winding(spark):
    cells = [cell for cell in product(range(3), repeat=2) if cell != (1, 1)] + [(9, 9)]
    rings = [square(*cells[0])[::-1]] + [square(*cell) for cell in cells[1:]]
    features = [
        {"feature_id": n, "layer_id": 1, "dep": "59", "geom": shape(points)}
        for n, points in enumerate(rings)
    ]
    metrics_df, dissolved_df = dissolve(table(spark, "zone_features", features), "dep")
    rings_col = F.col("geom.rings")
    assert values(dissolved_df, F.size(rings_col), signed_area(rings_col)) == [
        (1, -1),
        (2, -8),
    ]
    assert values(metrics_df, "area", "perimeter") == [(9, 20)]


@pytest.fixture(scope="module")
def zone_at(spark):
    shapes = {
        "00001": shape(square(0, 0, 4), square(1, 1)[::-1]),
        "00002": shape(square(4, 0, 4)[:-1]),
        "00003": shape(ring((0, 4), (4, 8), (4, 4), (0, 4))),
    }
    features = [
        {"feature_id": int(code), "layer_id": 1, "code_post": code, "geom": geom}
        for code, geom in shapes.items()
    ]
    grid = [(1, x / 2, y / 2) for x, y in product(range(-1, 18), repeat=2)]
    points_df = spark.createDataFrame(grid, ["layer_id", "x", "y"])
    polygons_df = table(spark, "zone_features", features).selectExpr(
        "layer_id", "code_post AS shape_id", "geom.rings"
    )
    return values(locate_points(points_df, polygons_df), "x", "y", "shape_id")


@pytest.mark.parametrize(
    ("point", "codes"),
    [
        ((0.5, 0.5), ["00001"]),
        ((1.5, 1.5), []),
        ((2, 1.5), ["00001"]),
        ((4, 2), ["00002"]),
        ((2, 4), ["00003"]),
        ((2, 6), ["00003"]),
        ((0, 0), ["00001"]),
        ((8, 2), []),
        ((4, 4), []),
    ],
)
def test_boundary_point_is_assigned_to_east_or_north_zone(zone_at, point, codes):
    assert [code for x, y, code in zone_at if (x, y) == point] == codes
