"""Graph algorithms implemented as iterative joins and aggregations.

Vertex degrees may be arbitrarily skewed, so a component is only processed in a single task once a
count shows that it is small. Each iteration is written to scratch storage, and loops run until
convergence rather than to a fixed depth.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack, closing
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from garimpo.functions.sql import create_literal_df
from garimpo.operators import small_graphs
from garimpo.operators.keyed import broadcast_if_small, join_aggregate
from garimpo.sources.scratch import (
    IterationCheckpoint,
    checkpoint,
    materialize,
    materialize_with_metric,
    staged,
)

# Number of edges a task buffers in memory at a time.
EDGES_PER_CHUNK = 1_000_000

# Components with at most this many edges are traversed in a single task, regardless of depth.
MAX_SMALL_COMPONENT = 200_000

# A vertex is a hub if its ancestor count times its descendant count exceeds this limit.
MAX_PATHS_PER_VERTEX = 10_000_000

# Path doubling is only used while its self-join produces at most this many rows per graph edge.
_MAX_DOUBLING_GROWTH = 2


def connected_components(
    edges: DataFrame, chunk_edges: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Return the ``component`` of each ``vertex`` in the undirected edge list ``a``-``b``.

    Self-loops are ignored, and the component ID is an arbitrary member vertex. Each iteration ranks
    the vertices randomly and merges every vertex into the lowest-ranked one that any task finds
    connected to it. This contracts any graph, even a long chain, by a constant factor, so all
    iterations together read little more than the first. However, each iteration launches tasks for
    every shuffle partition no matter how few edges remain, so once the edge count is small enough
    the rest is solved as a single chunk.
    """
    with ExitStack() as stack:
        edge_checkpoint = stack.enter_context(closing(IterationCheckpoint()))
        merge_history = []
        edges, edge_count = materialize_with_metric(
            edge_checkpoint.store, _normalize_edges(edges)
        )
        while edge_count > min(chunk_edges, MAX_SMALL_COMPONENT):
            merge_map = stack.enter_context(
                staged(_find_merge_targets(edges, len(merge_history), chunk_edges))
            )
            merge_history.append((merge_map, 2 * edge_count))
            for endpoint in "ab":
                edges = edges.join(
                    merge_map.toDF(endpoint, f"merged_{endpoint}"), endpoint
                )
            edges = _normalize_edges(edges.selectExpr("merged_a AS a", "merged_b AS b"))
            edges, edge_count = materialize_with_metric(edge_checkpoint.store, edges)

        components = _find_merge_targets(
            edges.coalesce(1), len(merge_history), chunk_edges
        )
        max_vertices = 2 * edge_count
        for merge_map, max_merge_vertices in reversed(merge_history):
            final_labels = broadcast_if_small(
                components.toDF("component", "final"), max_vertices
            )
            components = merge_map.join(final_labels, "component", "left").selectExpr(
                "vertex", "coalesce(final, component) AS component"
            )
            max_vertices = max_merge_vertices
        return materialize(components)


def find_descendants(
    edges: DataFrame, seed_edges: DataFrame, max_bfs_depth: int = 12
) -> DataFrame:
    """Return ``ancestor``, ``vertex`` and shortest ``depth`` along ``parent``-``child`` edges.

    ``seed_edges`` must contain all outgoing edges of the ancestors of interest. ``edges`` must be
    deduplicated and materialized. Cycles are allowed; a vertex is never its own descendant.

    Uses breadth-first search, which does no more work than the result requires. Beyond
    ``max_bfs_depth`` it applies path doubling, as long as the number of paths stays small.
    """
    direct_children = seed_edges.selectExpr(
        "parent AS ancestor", "child AS vertex", "1 AS depth"
    )
    frontier, frontier_count = materialize_with_metric(checkpoint, direct_children)
    visited, visited_count = frontier, frontier_count
    paths = edges.select("parent", "child")
    path_length = 1
    depth = 1
    path_checkpoint = IterationCheckpoint()
    while frontier_count:
        if (
            depth > max_bfs_depth
            and _count_doubling_join_rows(paths) <= _MAX_DOUBLING_GROWTH * edges.count()
        ):
            paths = path_checkpoint.store(_double_paths(paths))
            path_length = 2 * path_length
            frontier = visited.where(f"depth > {depth - path_length}")
            frontier_count = visited_count
        reached = (
            paths.withColumnRenamed("parent", "vertex")
            .join(broadcast_if_small(frontier, frontier_count), "vertex")
            .where("child <> ancestor")
            .groupBy("ancestor", F.expr("child AS vertex"))
            .agg(F.expr(f"min(depth) + {path_length} AS depth"))
        )
        unvisited = reached.join(
            broadcast_if_small(visited, visited_count), ["ancestor", "vertex"], "anti"
        )
        frontier, frontier_count = materialize_with_metric(checkpoint, unvisited)
        visited = visited.union(frontier)
        visited_count = visited_count + frontier_count
        depth += path_length
    path_checkpoint.close()
    return visited


def sum_descendant_weights(
    edges: DataFrame, weights: DataFrame, max_paths: int = MAX_PATHS_PER_VERTEX
) -> DataFrame:
    """Sum ``weights`` over the distinct descendants of each ``vertex`` that has any.

    ``weights`` has a ``vertex`` column followed by bigint columns. Small components are summed
    without generating ancestor-descendant pairs. A large component is split at a hub, such as any
    member of a large cycle or long chain: the hub's descendants are summed once, that total is
    added to all its ancestors, and the two remaining subgraphs are solved recursively. Only a large
    component without a hub falls back to enumerating all pairs.
    """
    weight_cols = weights.columns[1:]
    with ExitStack() as stack:
        edges = stack.enter_context(staged(edges.select("parent", "child")))
        weights = stack.enter_context(staged(weights))
        components = connected_components(edges.toDF("a", "b")).toDF(
            "parent", "component"
        )
        edges = stack.enter_context(
            staged(_with_small_component_flag(edges.join(components, "parent")))
        )
        small_sums = (
            edges.where("is_small")
            .join(weights.withColumnRenamed("vertex", "child"), "child", "left")
            .select("parent", "child", *weight_cols, "component")
            .fillna(0, weight_cols)
            .groupBy("component")
            .applyInArrow(small_graphs.descendant_sums, weights.schema.toNullable())
        )
        large_edges = edges.where("NOT is_small").select("parent", "child")
        partial_sums = reduce(
            DataFrame.union,
            _compute_large_component_partial_sums(
                large_edges, weights, max_paths, stack
            ),
            small_sums,
        )
        return materialize(
            partial_sums.groupBy("vertex").sum(*weight_cols).toDF(*weights.columns)
        )


def _compute_large_component_partial_sums(
    edges: DataFrame, weights: DataFrame, max_paths: int, stack: ExitStack
) -> list[DataFrame]:
    """Return partial sums that add up to ``sum_descendant_weights`` for large components.

    Each DataFrame has the same column order as ``weights``.
    """
    weight_cols = weights.columns[1:]
    if not (
        hub := _count_two_hop_paths(edges)
        .sort(F.desc("paths"), F.xxhash64("vertex"))
        .head()
    ):
        return []
    descendants = stack.enter_context(
        staged(_find_reachable_vertices(edges, hub.vertex))
    )
    ancestors = stack.enter_context(
        staged(_find_reachable_vertices(edges.toDF("child", "parent"), hub.vertex))
    )
    if not hub.paths or descendants.count() * ancestors.count() <= max_paths:
        return [
            join_aggregate(find_descendants(edges, edges), weights, "vertex").select(
                "ancestor", *weight_cols
            )
        ]

    descendant_weights = weights.join(descendants, "vertex")
    totals = descendant_weights.groupBy().sum(*weight_cols).head()
    remaining_edges = edges.join(descendants.toDF("child"), "child", "anti").select(
        "parent", "child"
    )
    # The hub no longer appears in these edges, so reuse it as a super-source for all its ancestors.
    seed_edges = ancestors.where(ancestors.vertex != hub.vertex).select(
        F.lit(hub.vertex), "vertex"
    )
    reachable = _find_reachable_vertices(
        stack.enter_context(staged(remaining_edges.union(seed_edges))), hub.vertex
    )
    reachable_edges = remaining_edges.join(reachable.toDF("parent"), "parent")
    non_ancestor_edges = edges.join(ancestors.toDF("parent"), "parent", "anti")
    return [
        ancestors.select("vertex", *map(F.lit, totals)),
        # The totals include the hub and any vertex in a cycle with it, so subtract their own weights.
        descendant_weights.join(ancestors, "vertex").selectExpr(
            "vertex", *(f"-{name}" for name in weight_cols)
        ),
        sum_descendant_weights(reachable_edges, weights, max_paths).join(
            ancestors, "vertex"
        ),
        sum_descendant_weights(non_ancestor_edges, weights, max_paths),
    ]


def find_nearest_sources(
    memberships: DataFrame, sources: DataFrame, targets: DataFrame
) -> DataFrame:
    """Return the nearest ``source`` and its ``distance`` for each target ``vertex``.

    Ties resolve to the smallest source, and unreachable targets get nulls. Two vertices are one hop
    apart if they share a ``hub`` in ``memberships``. Traversal goes through the hub, which avoids a
    self-join of its members.

    Only components containing both a source and a target are searched, the small ones in a single
    pass. Large components use breadth-first search, dropping hubs as they are visited. After a
    number of levels, connected components are recomputed on the remaining graph.
    """
    targets, results, levels_per_round = materialize(targets), [], 4

    def record_target_routes(routes: DataFrame) -> None:
        results.append(materialize(routes.join(targets, "vertex", "semi")))

    initial_frontier = sources.selectExpr("vertex", "0 AS distance", "vertex AS source")
    min_source = F.expr("min(source) AS source")
    with closing(IterationCheckpoint()) as membership_checkpoint, closing(
        IterationCheckpoint()
    ) as frontier_checkpoint:
        memberships, frontier = membership_checkpoint.store(
            memberships
        ), frontier_checkpoint.store(initial_frontier)
        record_target_routes(frontier)
        while not memberships.isEmpty():
            memberships = membership_checkpoint.store(
                _filter_active_components(memberships, frontier, targets)
            )
            small_components = memberships.where("is_small").join(
                frontier, "vertex", "left"
            )
            record_target_routes(
                small_components.groupBy("component").applyInArrow(
                    small_graphs.routes, frontier.schema
                )
            )

            memberships = memberships.where("NOT is_small").select("hub", "vertex")
            for _ in range(levels_per_round):
                if memberships.isEmpty():
                    break
                frontier_memberships = memberships.join(frontier, "vertex")
                hubs = frontier_memberships.groupBy(
                    "hub", F.expr("distance + 1 AS distance")
                ).agg(min_source)
                with staged(hubs) as hubs:
                    neighbors = memberships.join(hubs, "hub").groupBy(
                        "vertex", "distance"
                    )
                    frontier = frontier_checkpoint.store(
                        neighbors.agg(min_source).join(frontier, "vertex", "anti")
                    )
                    memberships = membership_checkpoint.store(
                        memberships.join(hubs, "hub", "anti")
                    )
                record_target_routes(frontier)
            levels_per_round *= 2
    return targets.join(reduce(DataFrame.union, results), "vertex", "left")


def _filter_active_components(
    memberships: DataFrame, frontier: DataFrame, targets: DataFrame
) -> DataFrame:
    """Filter memberships to the components in which the frontier can still reach a target."""
    representatives = memberships.groupBy("hub").agg(F.expr("min(vertex) AS a"))
    star_edges = join_aggregate(memberships, representatives, "hub").selectExpr(
        "a", "vertex AS b"
    )
    components = connected_components(star_edges)
    frontier_components, target_components = (
        components.join(vertices, "vertex", "semi").select("component").distinct()
        for vertices in (frontier, targets.join(frontier, "vertex", "anti"))
    )
    labeled = memberships.join(components, "vertex")
    return _with_small_component_flag(
        join_aggregate(
            labeled,
            frontier_components.join(target_components, "component"),
            "component",
            "semi",
        )
    )


def _with_small_component_flag(edges: DataFrame) -> DataFrame:
    """Add an ``is_small`` flag based on the edge count of each ``component``."""
    is_small = F.expr(f"count(*) <= {MAX_SMALL_COMPONENT} AS is_small")
    return join_aggregate(edges, edges.groupBy("component").agg(is_small), "component")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.where("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _find_merge_targets(edges: DataFrame, seed: int, chunk_edges: int) -> DataFrame:
    """Map each ``vertex`` to the lowest-ranked vertex connected to it within any chunk of edges."""

    # Nested functions are pickled by value, so executors do not need this package installed.
    def find_chunk_roots(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        chunk = pa.Table.from_batches(batches)
        vertices = pa.concat_arrays(
            chunk["a"].chunks + chunk["b"].chunks
        ).dictionary_encode()
        ranks = np.empty(len(vertices.dictionary), dtype=np.int64)
        ranks[vertices.indices] = np.concatenate([chunk["rank_a"], chunk["rank_b"]])
        # Reindex the vertices by rank, so that comparing indices is the same as comparing ranks.
        rank_order = np.argsort(ranks)
        a, b = np.argsort(rank_order)[vertices.indices].reshape(2, -1)
        # Vectorized union-find: link each edge's higher endpoint to its lower, then compress paths.
        parents = np.arange(len(ranks))
        while (unmerged := a != b).any():
            np.minimum.at(parents, np.maximum(a, b), np.minimum(a, b))
            while (parents != (grandparents := parents[parents])).any():
                parents = grandparents
            a, b = parents[a[unmerged]], parents[b[unmerged]]
        vertex_ids = vertices.dictionary.take(rank_order)
        return pa.record_batch(
            {"vertex": vertex_ids, "leader": vertex_ids.take(parents)}
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, edge_count = [], 0
        for batch in batches:
            buffer.append(batch)
            edge_count += len(batch)
            if edge_count >= chunk_edges:
                yield find_chunk_roots(buffer)
                buffer, edge_count = [], 0
        if edge_count:
            yield find_chunk_roots(buffer)

    ranked = edges.selectExpr(
        "*", *(f"xxhash64({seed}, {endpoint}) AS rank_{endpoint}" for endpoint in "ab")
    )
    return (
        ranked.mapInArrow(process_partition, edges.toDF("vertex", "leader").schema)
        .groupBy("vertex")
        .agg(F.expr(f"min_by(leader, xxhash64({seed}, leader)) AS component"))
    )


def _double_paths(paths: DataFrame) -> DataFrame:
    doubled = paths.toDF("parent", "via").join(paths.toDF("via", "child"), "via")
    return doubled.where("parent <> child").drop("via").distinct()


def _count_doubling_join_rows(paths: DataFrame) -> float:
    """Count the output rows of the self-join in ``_double_paths`` without running it."""
    return _count_two_hop_paths(paths).selectExpr("coalesce(sum(paths), 0)").head()[0]


def _count_two_hop_paths(edges: DataFrame) -> DataFrame:
    """Count the two-hop ``paths`` through each ``vertex`` (in-degree times out-degree)."""
    return (
        edges.selectExpr("stack(2, parent, true, child, false) AS (vertex, outgoing)")
        .groupBy("vertex")
        .agg(F.expr("double(count_if(outgoing)) * count_if(NOT outgoing) AS paths"))
    )


def _find_reachable_vertices(edges: DataFrame, start: str | int) -> DataFrame:
    """Return ``start`` and its descendants in a ``vertex`` column."""
    descendants = find_descendants(edges, edges.where(F.col("parent") == start)).select(
        "vertex"
    )
    return descendants.union(
        create_literal_df(edges.sparkSession, ["vertex"], [[start]])
    )
