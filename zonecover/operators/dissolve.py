"""Dissolve features into one outline per region, removing internal boundaries."""

from collections import defaultdict, deque
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecover.functions.geometry import RINGS_TYPE, polygon, signed_area
from zonecover.operators.graphs import connected_components
from zonecover.operators.joins import lookup
from zonecover.operators.shapes import EDGE, drawable, edge_length, ring_edges
from zonecover.storage.scratch import materialize

_Point = tuple[float, float]


class DissolveResult(NamedTuple):
    """Statistics and geometry of the dissolved regions.

    ``sizes`` has one row per region, with ``n_shapes``, ``area``, ``n_edges`` and ``perimeter``.
    ``features`` is a renderable layer with one feature per polygon of a region, that is, per
    connected component of shapes that share edges.
    """

    sizes: DataFrame
    features: DataFrame


def dissolve(features: DataFrame, region_col: str) -> DissolveResult:
    """Merge each layer's features by the non-null values of ``region_col``.

    An interior edge appears in both adjacent shapes, so the outline consists of the edges that
    occur an odd number of times. A simple aggregation finds these boundary edges, and only they
    are assembled into rings. Identical shapes are deduplicated.
    """
    region_key = ["layer_id", region_col]
    shapes = materialize(
        drawable(features.filter(F.col(region_col).isNotNull()))
        .groupBy(*region_key, "rings")
        .agg(F.min("feature_id").alias("feature_id"))
        .withColumn("signed_area", signed_area(F.col("rings")))
    )
    edges = ring_edges(shapes, [*region_key, "feature_id", "signed_area"])
    # Flip the edge direction for shapes with reversed winding order.
    direction = F.when(F.col("forward") == (F.col("signed_area") <= 0), 1).otherwise(-1)
    boundary_edges = materialize(
        edges.groupBy(*region_key, *EDGE)
        .agg(F.sum(direction).alias("heading"), F.min("feature_id").alias("feature_id"))
        .filter(F.col("heading").bitwiseAND(1) == 1)
    )

    perimeters = boundary_edges.groupBy(*region_key).agg(
        F.count("*").alias("n_edges"), F.sum(edge_length()).alias("perimeter")
    )
    sizes = (
        shapes.groupBy(*region_key)
        .agg(F.count("*").alias("n_shapes"), F.sum(F.abs("signed_area")).alias("area"))
        .join(perimeters, region_key, "left")
        .fillna(0, ["n_edges", "perimeter"])
    )
    labeled_edges = lookup(
        boundary_edges, _find_connected_shapes(edges, region_key), "feature_id", "left"
    )
    labeled_edges = labeled_edges.withColumn(
        "component", F.coalesce("component", "feature_id")
    )
    return DissolveResult(
        sizes,
        _outlines_to_features(labeled_edges, [*region_key, "component"]).drop(
            "component"
        ),
    )


def _find_connected_shapes(edges: DataFrame, region_key: list[str]) -> DataFrame:
    """Return the connected ``component`` of each ``feature_id`` sharing an edge in its region."""
    edge_owners = edges.groupBy(*region_key, *EDGE).agg(F.min("feature_id").alias("b"))
    adjacency = lookup(edges, edge_owners, [*region_key, *EDGE]).select(
        "layer_id", "feature_id", "b"
    )
    adjacency = (
        adjacency.toDF("graph", "a", "b").filter(F.col("a") != F.col("b")).distinct()
    )
    components = connected_components(materialize(adjacency))
    return components.select(F.col("node").alias("feature_id"), "component")


def _outlines_to_features(boundary_edges: DataFrame, group_key: list[str]) -> DataFrame:
    directed_edge = F.when(F.col("heading") > 0, F.array(*EDGE)).otherwise(
        F.array(*EDGE[2:], *EDGE[:2])
    )
    return (
        boundary_edges.groupBy(*group_key)
        .agg(
            F.min("feature_id").alias("feature_id"),
            F.collect_list(directed_edge).alias("edges"),
        )
        .withColumn("geom", polygon(F.arrow_udf(_trace_rings, RINGS_TYPE)("edges")))
        .drop("edges")
    )


def _trace_rings(outlines: pa.Array) -> pa.Array:
    point_type = pa.struct([("x", pa.float64()), ("y", pa.float64())])
    rings = [list(_iter_closed_rings(sorted(edges.as_py()))) for edges in outlines]
    return pa.array(rings, pa.list_(pa.list_(point_type)))


def _iter_closed_rings(edges: list[list[float]]) -> Iterator[list[_Point]]:
    """Assemble edges into closed rings with no repeated vertices, using each edge once.

    Every vertex has even degree, so the traversal cannot reach a dead end. Edges are followed in
    their original direction where possible, which keeps exterior rings clockwise.
    """
    adjacency: dict[_Point, deque] = defaultdict(deque)
    for edge_id, (x1, y1, x2, y2) in enumerate(edges):
        adjacency[x1, y1].append((edge_id, (x2, y2)))
        adjacency[x2, y2].appendleft((edge_id, (x1, y1)))

    visited_edges = set()
    for start in list(adjacency):
        path, path_index = [start], {start: 0}
        while adjacency[path[-1]]:
            edge_id, vertex = adjacency[path[-1]].pop()
            if edge_id in visited_edges:
                continue
            visited_edges.add(edge_id)
            if vertex in path_index:
                yield [*path[path_index[vertex] :], vertex]
                while path[-1] != vertex:
                    del path_index[path.pop()]
            else:
                path_index[vertex] = len(path)
                path.append(vertex)
