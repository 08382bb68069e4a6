"""Connected components and shortest paths over many graphs of any size.

Map graphs have a large diameter, so running one Spark stage per hop would be too slow. Both
operators instead split the edges into partitions of bounded size, solve each partition within a
task, and shuffle only to reconcile nodes shared between partitions. Edges ``(a, b)``, passed as
``links``, are undirected.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonecover.arrays import dense_ranks, expand_ranges
from zonecover.operators.joins import lookup, restrict
from zonecover.operators.ordering import number_rows
from zonecover.session import repartition_across_cluster
from zonecover.storage.scratch import materialize

EDGES_PER_PARTITION = 100_000
SEARCHES_PER_TASK = 16

_EDGE_COLUMNS = ["a", "b", "cost"]


def connected_components(
    links: DataFrame, partition_size: int = EDGES_PER_PARTITION
) -> DataFrame:
    """Compute ``(graph, node, component)`` from edges ``(graph, a, b)``.

    A component is identified by its smallest node. Each partition is contracted to one root per
    local component. A node with several roots creates edges between them, and that much smaller
    graph is solved recursively.
    """
    symmetric_edges = links.select("graph", "a", "b").union(
        links.select("graph", "b", "a")
    )
    schema = symmetric_edges.toDF("graph", "node", "root").schema

    def contract_partitions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(_find_local_roots, _rebatch(batches, partition_size))

    sorted_edges = symmetric_edges.repartitionByRange(
        "graph", "a", "b"
    ).sortWithinPartitions("graph", "a")
    # A node has one row per edge partition that contains it, regardless of its degree.
    min_root = F.min("root").over(Window.partitionBy("graph", "node"))
    roots = materialize(
        sorted_edges.mapInArrow(contract_partitions, schema).withColumn(
            "component", min_root
        )
    )
    is_min_root = F.col("root") == F.col("component")
    labels = roots.filter(is_min_root).select("graph", "node", "component").distinct()
    root_edges = (
        roots.filter(~is_min_root)
        .select("graph", "root", "component")
        .toDF("graph", "a", "b")
    )
    if root_edges.isEmpty():
        return labels
    root_components = connected_components(root_edges.distinct(), partition_size)
    relabelled = lookup(
        labels,
        root_components.toDF("graph", "component", "merged"),
        ["graph", "component"],
        "left",
    )
    component = F.coalesce("merged", "component").alias("component")
    return materialize(relabelled.select("graph", "node", component))


def find_nearest_sources(
    links: DataFrame,
    sources: DataFrame,
    graph_key: Sequence[str],
    partition_size: int = EDGES_PER_PARTITION,
) -> DataFrame:
    """Return ``(search, node, distance, source)`` for every node reachable in each search.

    ``links`` has the ``graph_key`` columns, ``a``, ``b``, a positive integer ``cost``, and
    approximate coordinates ``x``, ``y`` for spatial partitioning. ``sources`` has the ``graph_key``
    columns, ``search`` and ``node``. Distance ties go to the smallest source.

    A *label* is a candidate source and distance for a node. Labels propagate through a partition
    within one task. Improved labels on *boundary nodes*, which belong to several partitions, are
    exchanged until convergence. A graph that fits in one partition has no boundary nodes and is
    solved in a single step.
    """
    partition_key = [*graph_key, "piece"]
    node_key = [*graph_key, "node"]
    label_key = [*graph_key, "lane", "search", "node"]

    # Hash each graph's searches into buckets (``lane``), each with its own copy of the edges.
    bucket_counts = sources.groupBy(*graph_key).agg(
        F.ceil(F.count_distinct("search") / SEARCHES_PER_TASK).alias("n_lanes")
    )
    partitioned_edges = materialize(
        lookup(
            _partition_spatially(links, graph_key, partition_size),
            bucket_counts,
            graph_key,
        )
    )
    node_partitions = partitioned_edges.select(
        *partition_key, F.explode(F.array("a", "b")).alias("node")
    ).distinct()
    boundary_nodes = materialize(
        node_partitions.groupBy(*node_key)
        .count()
        .filter(F.col("count") > 1)
        .drop("count")
    )
    labels = lookup(sources, bucket_counts, graph_key).select(
        *graph_key,
        F.pmod(F.xxhash64("search"), "n_lanes").alias("lane"),
        "search",
        "node",
        F.lit(0).cast("long").alias("distance"),
        F.col("node").alias("source"),
    )

    def propagate_within_partitions(offers: DataFrame, edges: DataFrame) -> DataFrame:
        task_key = [*partition_key, "lane"]
        partitioned_labels = lookup(offers, node_partitions, node_key)
        all_buckets = F.explode(F.sequence(F.lit(0), F.col("n_lanes") - 1))
        replicated_edges = edges.select(
            *partition_key, all_buckets, *_EDGE_COLUMNS
        ).toDF(*task_key, *_EDGE_COLUMNS)
        return (
            repartition_across_cluster(partitioned_labels, *task_key)
            .groupBy(*task_key)
            .cogroup(
                repartition_across_cluster(replicated_edges, *task_key).groupBy(
                    *task_key
                )
            )
            .applyInArrow(_propagate_labels, partitioned_labels.schema)
            .select(*offers.columns)
        )

    def select_best_labels(offers: DataFrame, *tie_breakers: str) -> DataFrame:
        best_label = F.min(F.struct("distance", "source", *tie_breakers)).alias("best")
        return offers.groupBy(*label_key).agg(best_label).select(*label_key, "best.*")

    if not boundary_nodes.isEmpty():
        node_partitions = materialize(node_partitions)
        split_graph_edges = materialize(
            restrict(partitioned_edges, boundary_nodes, graph_key)
        )
        current_labels = frontier = restrict(labels, boundary_nodes, graph_key)
        while not frontier.isEmpty():
            boundary_labels = lookup(
                propagate_within_partitions(frontier, split_graph_edges),
                boundary_nodes,
                node_key,
            )
            candidates = current_labels.withColumn("new", F.lit(False)).unionByName(
                boundary_labels.withColumn("new", F.lit(True))
            )
            best_labels = materialize(select_best_labels(candidates, "new"))
            current_labels = best_labels.drop("new")
            frontier = best_labels.filter("new").drop("new")
        labels = labels.unionByName(current_labels.filter(F.col("distance") > 0))

    all_labels = propagate_within_partitions(labels, partitioned_edges).unionByName(
        labels
    )
    return select_best_labels(all_labels).select("search", "node", "distance", "source")


def _partition_spatially(
    links: DataFrame, graph_key: Sequence[str], partition_size: int
) -> DataFrame:
    """Add each edge's spatial partition id as ``piece``.

    A graph too large for one partition is split into strips from west to east, and each strip into
    tiles from south to north, so that a path across the graph crosses few partitions.
    """
    edge_counts = links.groupBy(*graph_key).count()
    oversized_graphs = materialize(edge_counts.filter(F.col("count") > partition_size))
    single_partition = links.withColumn("piece", F.lit(0).cast("long"))
    if oversized_graphs.isEmpty():
        return single_partition
    edges_per_strip = partition_size * F.ceil(F.sqrt(F.col("count") / partition_size))
    ranked_by_x = number_rows(
        lookup(links, oversized_graphs, graph_key), graph_key, ["x", "a", "b"], "rank"
    )
    strips = ranked_by_x.withColumn("slab", F.ceil(F.col("rank") / edges_per_strip))
    tiles = number_rows(strips, graph_key, ["slab", "y", "a", "b"]).select(
        *links.columns, F.ceil(F.col("position") / partition_size).alias("piece")
    )
    return lookup(
        single_partition, oversized_graphs, graph_key, "left_anti"
    ).unionByName(tiles)


def _rebatch(batches: Iterator[pa.RecordBatch], max_rows: int) -> Iterator[pa.Table]:
    """Regroup batches into tables of at most ``max_rows`` rows."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*pending, batch])
        while len(table) > max_rows:
            yield table[:max_rows]
            table = table[max_rows:]
        pending = table.to_batches()
    if pending:
        yield pa.Table.from_batches(pending)


def _find_local_roots(links: pa.Table) -> pa.RecordBatch:
    """Map each node in ``links`` to the smallest node of its local component, using union-find."""
    graph_ids, graph_idx = dense_ranks(links["graph"])
    node_ids, node_idx = dense_ranks(
        pa.chunked_array(links["a"].chunks + links["b"].chunks)
    )
    node_keys, endpoints = np.unique(
        np.tile(graph_idx, 2) * len(node_ids) + node_idx, return_inverse=True
    )
    a, b = np.split(endpoints, 2)

    root = np.arange(len(node_keys))
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]
        roots_differ = root[a] != root[b]
        a = root[a[roots_differ]]
        b = root[b[roots_differ]]

    graph_idx, node_idx = np.divmod(node_keys, len(node_ids))
    return pa.record_batch(
        {
            "graph": graph_ids.take(graph_idx),
            "node": node_ids.take(node_idx),
            "root": node_ids.take(node_idx[root]),
        }
    )


def _propagate_labels(offers: pa.Table, links: pa.Table) -> pa.Table:
    """Return the best label per search and reachable node within one partition.

    Edges are relaxed until convergence, starting from the candidate labels in ``offers``.
    """
    if not len(offers):
        return offers
    node_ids, endpoints = dense_ranks(
        pa.chunked_array(links["a"].chunks + links["b"].chunks)
    )
    edge_order = np.argsort(endpoints)
    neighbours = np.roll(endpoints, len(links))[edge_order]
    degree = np.bincount(endpoints)
    edge_offsets = np.cumsum(degree) - degree

    # Encode each label as one integer that sorts by distance and then by source.
    search_ids, search_idx = dense_ranks(offers["search"])
    source_ids, source_idx = dense_ranks(offers["source"])
    encoded_costs = np.tile(links["cost"].to_numpy().astype(np.int64), 2)[
        edge_order
    ] * len(source_ids)
    unreached = np.iinfo(np.int64).max
    labels = np.full(len(search_ids) * len(node_ids), unreached)

    label_idx = (
        search_idx * len(node_ids) + pc.index_in(offers["node"], node_ids).to_numpy()
    )
    candidates = offers["distance"].to_numpy() * len(source_ids) + source_idx
    while len(label_idx):
        frontier = np.unique(label_idx[candidates < labels[label_idx]])
        np.minimum.at(labels, label_idx, candidates)
        node_idx = frontier % len(node_ids)
        frontier_idx, edge_idx = expand_ranges(edge_offsets[node_idx], degree[node_idx])
        label_idx = (frontier - node_idx)[frontier_idx] + neighbours[edge_idx]
        candidates = labels[frontier][frontier_idx] + encoded_costs[edge_idx]

    label_idx = np.flatnonzero(labels != unreached)
    search_idx, node_idx = np.divmod(label_idx, len(node_ids))
    distance, source_idx = np.divmod(labels[label_idx], len(source_ids))
    columns = {
        name: pa.repeat(offers[name][0], len(label_idx)) for name in offers.column_names
    }
    columns.update(
        search=search_ids.take(search_idx),
        node=node_ids.take(node_idx),
        distance=distance,
        source=source_ids.take(source_idx),
    )
    return pa.table(columns)
