"""Linear-space shortest path through a sequence of steps over a small set of states.

Uses Hirschberg's (1975) divide-and-conquer algorithm. A forward pass computes a cost vector over
the first half of the sequence, and a backward pass does the same over the second. Their sum
identifies the shortest path's state at the midpoint, and each half is then solved independently.
No predecessor table is stored.

Every edge (state transition) has a label. Ties between equal-cost paths go to the lexicographically
smallest label sequence, so the forward pass also ranks states by the labels on their best paths.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple


class Transition(NamedTuple):
    """A weighted edge within a step. Edges from the same source state have distinct labels."""

    source: int
    target: int
    cost: int
    label: int | str


Step = Sequence[Transition]


def cheapest_way(
    steps: Sequence[Step], source: int, target: int
) -> Iterator[Transition]:
    """Return the shortest path from ``source`` to ``target``, as one transition per step.

    ``target`` must be reachable from ``source``.
    """

    def solve(start: int, end: int, source: int, target: int) -> Iterator[Transition]:
        if end - start == 1:
            yield min(edge for edge in steps[start] if edge[:2] == (source, target))
        elif end > start:
            mid = (start + end) // 2
            forward = _forward_costs(steps, range(start, mid), source)
            backward = _backward_costs(steps, range(mid, end), target)
            candidates = (
                (cost + backward[state], rank, state)
                for state, (cost, rank) in forward.items()
                if state in backward
            )
            *_, mid_state = min(candidates)
            yield from solve(start, mid, source, mid_state)
            yield from solve(mid, end, mid_state, target)

    return solve(0, len(steps), source, target)


def as_one_step(steps: Sequence[Step]) -> list[Transition]:
    """Reduce ``steps`` to one equivalent step: the shortest path between each pair of states."""
    return [
        Transition(source, target, cost, rank)
        for source in sorted({edge.source for edge in steps[0]})
        for target, (cost, rank) in _forward_costs(
            steps, range(len(steps)), source
        ).items()
    ]


def _forward_costs(
    steps: Sequence[Step], indices: range, start: int
) -> dict[int, tuple[int, int]]:
    """Return the cost and lexicographic label rank of the best path to each reachable state."""
    frontier = {start: (0, 0)}
    for index in indices:
        best_paths: dict[int, tuple] = {}
        for source, target, cost, label in steps[index]:
            if source in frontier:
                prefix_cost, rank = frontier[source]
                path = (prefix_cost + cost, rank, label)
                best_paths[target] = min(path, best_paths.get(target, path))
        sorted_paths = sorted(best_paths.items(), key=lambda item: item[1][1:])
        frontier = {
            state: (path[0], rank) for rank, (state, path) in enumerate(sorted_paths)
        }
    return frontier


def _backward_costs(steps: Sequence[Step], indices: range, end: int) -> dict[int, int]:
    """Return the minimum cost of reaching ``end`` from each state."""
    suffix_costs = {end: 0}
    for index in reversed(indices):
        source_costs: dict[int, int] = {}
        for source, target, cost, _ in steps[index]:
            if target in suffix_costs:
                total = cost + suffix_costs[target]
                source_costs[source] = min(total, source_costs.get(source, total))
        suffix_costs = source_costs
    return suffix_costs
