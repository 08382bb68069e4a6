"""Compare graph operators with brute force, using partitions small enough to split every graph."""

import heapq
from collections import defaultdict
from itertools import pairwise
from random import Random

import pytest

from tests.support import values
from zonecover.operators.graphs import connected_components, find_nearest_sources


def dijkstra_nearest_sources(edges: list[tuple], sources: list) -> dict:
    adjacency = defaultdict(list)
    for a, b, cost in edges:
        adjacency[a].append((b, cost))
        adjacency[b].append((a, cost))
    settled = {}
    heap = sorted((0, source, source) for source in sources)
    while heap:
        distance, source, node = heapq.heappop(heap)
        if node not in settled:
            settled[node] = distance, source
            for neighbour, cost in adjacency[node]:
                heapq.heappush(heap, (distance + cost, source, neighbour))
    return settled


@pytest.mark.parametrize("piece_size", [50, 100_000])
def test_connected_components_on_path_star_and_random_graphs(spark, piece_size):
    rng = Random(0)
    graphs = [
        list(pairwise(range(300))),
        list(pairwise(rng.sample(range(300), 300))),
        [(leaf, 999) for leaf in range(200)],
        [(rng.randrange(300), rng.randrange(300)) for _ in range(180)],
    ]
    expected = []
    for graph_id, edges in enumerate(graphs):
        unvisited = {node for edge in edges for node in edge}
        while unvisited:
            reachable = dijkstra_nearest_sources(
                [(*edge, 1) for edge in edges], [min(unvisited)]
            )
            expected += [
                (graph_id, node, source) for node, (_, source) in reachable.items()
            ]
            unvisited -= reachable.keys()

    edge_rows = [
        (graph_id, *edge) for graph_id, edges in enumerate(graphs) for edge in edges
    ]
    actual_df = connected_components(
        spark.createDataFrame(edge_rows, ["graph", "a", "b"]), piece_size
    )
    assert values(actual_df, "graph", "node", "component") == sorted(expected)


@pytest.mark.parametrize("piece_size", [40, 100_000])
def test_nearest_sources_with_ties_and_unreachable_nodes(spark, piece_size):
    rng = Random(1)
    grid = [(n, n + step) for n in range(100) for step in (1, 10) if rng.random() < 0.7]
    graphs = [
        [(f"{a:03}", f"{b:03}", rng.choice([1, 2, 2])) for a, b in edges]
        for edges in (grid, pairwise(range(120)))
    ]
    searches = [
        (
            search_id % 2,
            search_id,
            [f"{node:03}" for node in rng.sample(range(130), 1 + search_id % 3)],
        )
        for search_id in range(40)
    ]
    expected = [
        (search_id, node, *label)
        for graph_id, search_id, sources in searches
        for node, label in dijkstra_nearest_sources(graphs[graph_id], sources).items()
    ]

    edges = [
        (graph_id, a, b, cost, *divmod(int(a), 10))
        for graph_id, graph_edges in enumerate(graphs)
        for a, b, cost in graph_edges
    ]
    sources = [
        (graph_id, search_id, node)
        for graph_id, search_id, nodes in searches
        for node in nodes
    ]
    actual_df = find_nearest_sources(
        spark.createDataFrame(edges, ["graph", "a", "b", "cost", "x", "y"]),
        spark.createDataFrame(sources, ["graph", "search", "node"]),
        ["graph"],
        piece_size,
    )
    assert values(actual_df, "search", "node", "distance", "source") == sorted(expected)
