"""In-memory graph traversals for a connected component known to fit in a single task."""

from __future__ import annotations

import sys
from collections import Counter, defaultdict
from collections.abc import Hashable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle these functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

AdjacencyList = defaultdict[Hashable, list]


def routes(memberships: pa.Table) -> pa.Table:
    """Run a multi-source BFS from the vertices with a ``source``, all at the same ``distance``."""
    hubs = defaultdict(list)
    members = defaultdict(list)
    frontier = {}
    distance = 0
    for row in memberships.to_pylist():
        hubs[row["vertex"]].append(row["hub"])
        members[row["hub"]].append(row["vertex"])
        if row["source"] is not None:
            frontier[row["vertex"]], distance = row["source"], row["distance"]

    visited, rows = set(frontier), []
    while frontier:
        distance, next_frontier = distance + 1, {}
        for vertex in sorted(frontier, key=frontier.get):
            for dst in (
                member for hub in hubs[vertex] for member in members.pop(hub, ())
            ):
                if dst not in visited:
                    visited.add(dst)
                    next_frontier[dst] = frontier[vertex]
                    rows.append(
                        {
                            "vertex": dst,
                            "distance": distance,
                            "source": next_frontier[dst],
                        }
                    )
        frontier = next_frontier
    return pa.Table.from_pylist(
        rows, memberships.select(["vertex", "distance", "source"]).schema
    )


def descendant_sums(edges: pa.Table) -> pa.Table:
    """Sum the descendant weights of each ``parent``, given edges with their ``child``'s weights.

    Each strongly connected component (SCC) is condensed into one node. A node with a single parent
    is merged into that parent's subtree. Only nodes with multiple parents can be double-counted,
    so only those are tracked, in a bitmask.
    """
    measures = edges.drop_columns(["parent", "child", "component"])
    edge_list = list(zip(edges["parent"].to_pylist(), edges["child"].to_pylist()))
    zeros = np.zeros(measures.num_columns, np.int64)
    weights = dict(
        zip((child for _, child in edge_list), np.column_stack(measures.columns))
    )

    sccs = _strongly_connected_components(edge_list)
    scc_index = {vertex: node for node, scc in enumerate(sccs) for vertex in scc}
    successors = [set() for _ in sccs]
    for parent, child in edge_list:
        successors[scc_index[parent]] |= {scc_index[child]} - {scc_index[parent]}
    in_degree = Counter(child for children in successors for child in children)

    # Per node: its subtree weight, a bitmask of its shared (multi-parent) descendants, and the
    # total weight of their subtrees.
    subtree_sum = {}
    shared_mask = {}
    shared_sum = {}
    ref_count = in_degree.copy()
    for node in reversed(range(len(sccs))):
        subtree_sum[node] = sum(weights.get(vertex, zeros) for vertex in sccs[node])
        shared_mask[node], counted_mask, shared_sum[node] = 0, 0, zeros
        for child in successors[node]:
            if shared_mask[child].bit_count() > counted_mask.bit_count():
                counted_mask, shared_sum[node] = shared_mask[child], shared_sum[child]
            ref_count[child] -= 1
            shared_mask[node] |= (
                shared_mask[child] if ref_count[child] else shared_mask.pop(child)
            )
            if in_degree[child] == 1:
                subtree_sum[node] += subtree_sum[child]
            else:
                shared_mask[node] |= 1 << child
        uncounted = (
            subtree_sum[bit] for bit in _iter_set_bits(shared_mask[node] ^ counted_mask)
        )
        shared_sum[node] = sum(uncounted, shared_sum[node])

    parents = edges["parent"].unique()
    sums = [
        subtree_sum[scc_index[vertex]]
        + shared_sum[scc_index[vertex]]
        - weights.get(vertex, zeros)
        for vertex in parents.to_pylist()
    ]
    return pa.table([parents, *np.transpose(sums)], ["vertex", *measures.column_names])


def _strongly_connected_components(edge_list: list[tuple]) -> list[list]:
    """Return the strongly connected components in topological order (Kosaraju's algorithm)."""
    children = defaultdict(list)
    parents = defaultdict(list)
    for parent, child in edge_list:
        children[parent].append(child)
        parents[child].append(parent)
    order = list(_dfs_postorder(list(children), children, set()))
    visited = set()
    return [
        list(_dfs_postorder([v], parents, visited))
        for v in reversed(order)
        if v not in visited
    ]


def _dfs_postorder(
    roots: Iterable, neighbours: AdjacencyList, visited: set
) -> Iterator:
    """Yield the unvisited vertices reachable from ``roots`` in depth-first postorder."""
    stack = [(None, iter(roots))]
    while stack:
        for vertex in stack[-1][1]:
            if vertex not in visited:
                visited.add(vertex)
                stack.append((vertex, iter(neighbours[vertex])))
                break
        else:
            vertex, _ = stack.pop()
            if stack:
                yield vertex


def _iter_set_bits(mask: int) -> Iterator[int]:
    while mask:
        yield (highest_bit := mask.bit_length() - 1)
        mask ^= 1 << highest_bit
