"""Zone adjacency and the map coverage metrics derived from it.

Zones are adjacent if their features share an edge with exactly equal endpoints. Sharing only a
vertex does not count.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonecover.functions.digests import set_digest
from zonecover.operators.graphs import connected_components, find_nearest_sources
from zonecover.operators.joins import broadcast_if_small, salted_join, lookup, restrict
from zonecover.operators.selection import select_all
from zonecover.operators.shapes import EDGE, drawable, edge_length, ring_edges
from zonecover.operators.zones import LAYER_KEY, MAP_KEY, ZONE, build_zone_domain
from zonecover.storage.scratch import materialize

# Graph nodes are zones and stacked borders. The prefixes avoid ID collisions and sort zones first.
_ZONE_PREFIX, _BORDER_PREFIX = "a", "b"
_HOP_COST = 2


class _Borders(NamedTuple):
    """A layer's borders, each with ``n_edges``, ``border_length`` and an approximate ``x``, ``y``.

    Nearly all borders separate two zones and are stored in ``pairs`` as ``code_a`` and ``code_b``.
    With duplicate geometries, any number of zones can share a border. These are stored in
    ``stacked``, one row per ``border`` ID and ``code``, so k zones need k rows instead of O(k^2).
    """

    pairs: DataFrame
    stacked: DataFrame


def compute_zone_adjacency(keyed_features: DataFrame) -> DataFrame:
    """Return one row per adjacent zone pair, with the count and total length of shared edges."""
    pairs, stacked = _find_borders(keyed_features)
    border_key = [*LAYER_KEY, "border"]
    stacked_pairs = salted_join(
        stacked.withColumnRenamed("code", "code_a"),
        stacked.select(*border_key, F.col("code").alias("code_b")),
        border_key,
        "code_a",
        "code_b",
    ).filter(F.col("code_a") < F.col("code_b"))
    return (
        pairs.unionByName(stacked_pairs.drop("border"))
        .groupBy(*LAYER_KEY, "code_a", "code_b")
        .agg(
            F.sum("n_edges").alias("n_edges"),
            F.sum("border_length").alias("border_length"),
        )
    )


def find_service_areas(selection: DataFrame, keyed_features: DataFrame) -> DataFrame:
    """Label each selected zone with the lowest code and the size of its service area.

    A service area is a connected component of a map's selected zones.
    """
    selected = materialize(
        selection.select(*MAP_KEY, "code", _zone_code_to_node("code").alias("node"))
    )
    edges = materialize(
        _build_adjacency_graph(
            restrict(keyed_features, selected, LAYER_KEY, bulky=True)
        )
    )
    selected_targets = selected.select(
        "map_id", F.col("node").alias("b"), F.lit(True).alias("selected")
    )
    selected_edges = (
        salted_join(
            selected.withColumnRenamed("node", "a"),
            edges,
            [*LAYER_KEY, "a"],
            "map_id",
            "b",
        )
        .transform(lookup, selected_targets, ["map_id", "b"], "left")
        .filter(F.col("selected") | F.col("b").startswith(_BORDER_PREFIX))
        .select(F.col("map_id").alias("graph"), "a", "b")
    )
    components = connected_components(materialize(selected_edges)).withColumnRenamed(
        "graph", "map_id"
    )
    members = selected.join(components, ["map_id", "node"], "left").select(
        "map_id",
        "code",
        _node_to_zone_code(F.coalesce("component", "node")).alias("area_code"),
    )
    area_sizes = members.groupBy("map_id", "area_code").agg(
        F.count("*").alias("n_zones")
    )
    return lookup(members, area_sizes, ["map_id", "area_code"]).select(
        *members.columns, "n_zones"
    )


def compute_hops_to_coverage(
    selection: DataFrame, keyed_features: DataFrame
) -> DataFrame:
    """Find the nearest selected zone and its distance for every zone of each map with a selection.

    ``hops`` is the number of borders crossed. Both ``hops`` and ``nearest_code`` are null if no
    selected zone is reachable.
    """
    selected = materialize(
        selection.select(*MAP_KEY, _zone_code_to_node("code").alias("node"))
    )
    keyed_features = restrict(keyed_features, selected, LAYER_KEY, bulky=True)
    nearest = find_nearest_sources(
        _build_adjacency_graph(keyed_features),
        selected.withColumnRenamed("map_id", "search"),
        LAYER_KEY,
    )
    reachable = nearest.select(
        F.col("search").alias("map_id"),
        _node_to_zone_code(F.col("node")).alias("code"),
        (F.col("distance") / _HOP_COST).cast("long").alias("hops"),
        _node_to_zone_code(F.col("source")).alias("nearest_code"),
    )
    zones = select_all(
        selected.select(*MAP_KEY).distinct(), build_zone_domain(keyed_features)
    )
    return zones.select("map_id", "code").join(reachable, ["map_id", "code"], "left")


def _find_borders(keyed_features: DataFrame) -> _Borders:
    edge_key = [*LAYER_KEY, *EDGE]
    zone_edges = ring_edges(
        drawable(keyed_features.filter(F.col("code").isNotNull())), ZONE
    )
    border_aggs = [
        F.count("*").alias("n_edges"),
        F.sum(edge_length()).alias("border_length"),
        F.min("x1").alias("x"),
        F.min("y1").alias("y"),
    ]

    stacked_edge_col = F.when(F.col("n_sides") > 2, F.struct(*EDGE)).alias(
        "crowded_edge"
    )
    shared_borders = materialize(
        zone_edges.groupBy(*edge_key)
        .agg(
            F.min("code").alias("code_a"),
            F.max("code").alias("code_b"),
            F.count("*").alias("n_sides"),
        )
        .filter(F.col("code_a") != F.col("code_b"))
        .groupBy(*LAYER_KEY, "code_a", "code_b", stacked_edge_col)
        .agg(*border_aggs)
    )
    is_pair = F.col("crowded_edge").isNull()

    stacked_edges = broadcast_if_small(
        shared_borders.filter(~is_pair).select(*LAYER_KEY, "crowded_edge.*")
    )
    stacked_edge_zones = materialize(
        lookup(zone_edges, stacked_edges, edge_key).select(*edge_key, "code").distinct()
    )
    # Edges shared by the same set of zones form one border, identified by a digest of their codes.
    borders = (
        stacked_edge_zones.groupBy(*edge_key)
        .agg(set_digest("code").alias("border"))
        .groupBy(*LAYER_KEY, "border")
        .agg(F.min(F.struct(*EDGE)).alias("sample"), *border_aggs)
        .select("*", "sample.*")
    )
    stacked = lookup(stacked_edge_zones, borders, edge_key).drop("sample", *EDGE)
    return _Borders(
        shared_borders.filter(is_pair).drop("crowded_edge"), materialize(stacked)
    )


def _build_adjacency_graph(keyed_features: DataFrame) -> DataFrame:
    """Build the weighted edge list. A stacked border is a node half a hop from each of its zones."""
    pairs, stacked = _find_borders(keyed_features)
    border_node = F.concat(F.lit(_BORDER_PREFIX), "border")
    location_cols = [*LAYER_KEY, "x", "y"]
    direct_edges = pairs.select(
        *location_cols,
        _zone_code_to_node("code_a"),
        _zone_code_to_node("code_b"),
        F.lit(_HOP_COST)
    )
    half_hop_edges = stacked.select(
        *location_cols, _zone_code_to_node("code"), border_node, F.lit(_HOP_COST // 2)
    )
    return direct_edges.union(half_hop_edges).toDF(*location_cols, "a", "b", "cost")


def _zone_code_to_node(code_col: str) -> Column:
    return F.concat(F.lit(_ZONE_PREFIX), code_col)


def _node_to_zone_code(node: Column) -> Column:
    return F.substr(node, F.lit(len(_ZONE_PREFIX) + 1))
