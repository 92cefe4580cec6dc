"""Optimal binary graph labelling by minimum cut, using Dinic's maximum flow algorithm."""

from collections.abc import Iterable, Sequence


def find_min_cut_labels(
    unary_scores: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return the minimum-cost boolean labelling of the nodes, breaking ties towards false.

    A positive unary score favours true and a negative one false. The opposite label costs the score's magnitude, which
    is the capacity of the node's arc from the source or to the sink. An edge (node, node, weight) costs its weight if
    its endpoints have different labels.
    """
    supply = list(unary_scores)
    residual: list[dict[int, int]] = [{} for _ in supply]
    for u, v, weight in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + weight
    while True:
        levels = _levels(supply, residual)
        if all(supply[node] >= 0 for node in levels):
            return [node in levels for node in range(len(supply))]
        level_graph = {
            node: [dst for dst in residual[node] if levels.get(dst) == level + 1]
            for node, level in levels.items()
        }
        for node in levels:
            _push_flow(node, supply, residual, level_graph)


def _levels(supply: list[int], residual: list[dict[int, int]]) -> dict[int, int]:
    """Return the BFS level of each node reachable from the source in the residual graph."""
    queue = [node for node, amount in enumerate(supply) if amount > 0]
    levels = dict.fromkeys(queue, 0)
    for node in queue:
        for dst, capacity in residual[node].items():
            if capacity and dst not in levels:
                levels[dst] = levels[node] + 1
                queue.append(dst)
    return levels


def _push_flow(
    start: int,
    supply: list[int],
    residual: list[dict[int, int]],
    level_graph: dict[int, list[int]],
) -> None:
    """Push a node's supply through ``level_graph`` to nodes with demand, pruning saturated and dead-end arcs."""
    path = [start]
    while path and supply[start] > 0:
        node = path[-1]
        if supply[node] < 0:
            arcs = list(zip(path, path[1:], strict=False))
            flow = min(
                supply[start], -supply[node], *(residual[src][dst] for src, dst in arcs)
            )
            for src, dst in arcs:
                residual[src][dst] -= flow
                residual[dst][src] += flow
            supply[start] -= flow
            supply[node] += flow
            path = [start]
        elif not level_graph[node]:
            path.pop()
            if path:
                level_graph[path[-1]].pop()
        elif residual[node][level_graph[node][-1]]:
            path.append(level_graph[node][-1])
        else:
            level_graph[node].pop()
