"""Minimum-cost binary labeling of graph nodes using a minimum s-t cut."""

from __future__ import annotations

from collections.abc import Iterable, Sequence


def find_min_cut_source_side(
    terminal_caps: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return whether each node is on the source side of the min cut with the smallest source side.

    A positive ``terminal_caps[i]`` is the capacity from the source to node ``i``; a negative value
    is the capacity from that node to the sink. ``edges`` are undirected ``(u, v, capacity)``
    tuples. Flow is pushed from one node at a time along shortest augmenting paths. When a node has
    excess but no augmenting path, all nodes reachable from it are permanently assigned to the
    source side and skipped in later searches.
    """
    excess = list(terminal_caps)
    on_source_side = [False] * len(terminal_caps)
    residual: list[dict[int, int]] = [{} for _ in terminal_caps]
    for u, v, capacity in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + capacity
    for start in range(len(terminal_caps)):
        while excess[start] > 0 and not on_source_side[start]:
            parents, end = _find_augmenting_path(
                start, excess, residual, on_source_side
            )
            if end is None:
                for node in parents:
                    on_source_side[node] = True
                break
            path, node = [], end
            while node != start:
                path.append((parents[node], node))
                node = parents[node]
            flow = min(excess[start], -excess[end], *(residual[u][v] for u, v in path))
            excess[start] -= flow
            excess[end] += flow
            for u, v in path:
                residual[u][v] -= flow
                residual[v][u] += flow
    return on_source_side


def _find_augmenting_path(
    start: int,
    excess: list[int],
    residual: list[dict[int, int]],
    on_source_side: list[bool],
) -> tuple[dict[int, int], int | None]:
    """Return the BFS parent map from ``start`` and the first node with sink capacity, if any."""
    parents, queue = {start: start}, [start]
    for node in queue:
        for neighbor, capacity in residual[node].items():
            if capacity and neighbor not in parents and not on_source_side[neighbor]:
                parents[neighbor] = node
                if excess[neighbor] < 0:
                    return parents, neighbor
                queue.append(neighbor)
    return parents, None
