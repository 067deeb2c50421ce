"""Breadth-first search."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradepanel.graphs.edges import symmetrize_edges, compute_degrees
from tradepanel.operators.joins import prevent_broadcast
from tradepanel.operators.reshape import union_by_name
from tradepanel.storage.scratch import materialize, materialize_with_metrics, release

_STEPS_PER_CHECKPOINT = 5
# Shortcut edges are added only while the estimated two-hop paths per edge stay within this limit.
_MAX_SPARSE_DEGREE = 16


def hop_distances(
    edges: DataFrame, sources: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Return each node reachable from a source with its minimum ``hops``, with no depth limit.

    Each job runs several BFS steps that reuse a single shuffle of the edges. Between jobs, edges
    into visited nodes are pruned, as are graphs whose search has finished. While the remaining
    graph is sparse, such as a long chain, shortcut edges also double the hops covered per step.
    """
    adjacency = symmetrize_edges(edges, scope).withColumn("length", F.lit(1))
    frontier = sources.select(*scope, "node").distinct()
    results = []
    hop_offset = 0
    hops_per_step = 1
    hops = F.col("hops")
    while True:
        visited = _expand_frontier(frontier, adjacency, scope, hops_per_step)
        max_hops = hops_per_step * _STEPS_PER_CHECKPOINT
        visited, metrics = materialize_with_metrics(
            visited, "reached", hops=F.max(hops)
        )
        # Nodes at max_hops form the next frontier and are emitted by the next job.
        results.append(
            visited.where(hops < max_hops).withColumn("hops", hops + hop_offset)
        )
        if metrics["hops"] != max_hops:
            release(adjacency)
            return union_by_name(results)

        frontier = visited.where(hops == max_hops)
        hop_offset = hop_offset + max_hops
        remaining = adjacency
        if scope:
            remaining = remaining.join(
                frontier.select(*scope).distinct(), list(scope), "left_semi"
            )
        remaining = remaining.join(
            visited.withColumnRenamed("node", "dst"), [*scope, "dst"], "left_anti"
        )
        if _is_sparse(remaining, scope):
            remaining = _add_two_hop_edges(remaining, scope)
            hops_per_step = 2 * hops_per_step
        remaining = materialize(remaining, "links")
        release(adjacency)
        adjacency = remaining


def _expand_frontier(
    frontier: DataFrame, adjacency: DataFrame, scope: Sequence[str], hops_per_step: int
) -> DataFrame:
    """Run one job's BFS steps and return the visited nodes with their hop counts.

    ``adjacency`` must directly connect all nodes up to ``hops_per_step`` hops apart.
    """
    node_key = F.struct(*scope, "node")
    out_edges = adjacency.withColumnRenamed("src", "node").select(
        node_key.alias("origin"), "dst", "length"
    )
    join_condition = (F.col("origin") == node_key) & F.col("on_rim")
    current_state = F.struct("node", "hops", F.lit(False).alias("on_rim"))
    neighbour_state = F.struct(
        F.col("dst").alias("node"),
        (F.col("hops") + F.col("length")).alias("hops"),
        (F.col("length") == hops_per_step).alias("on_rim"),
    )
    aggregations = F.min("hops").alias("hops"), F.bool_and("on_rim").alias("on_rim")

    visited = frontier.withColumns({"hops": F.lit(0), "on_rim": F.lit(True)})
    for _ in range(_STEPS_PER_CHECKPOINT):
        expanded = visited.join(prevent_broadcast(out_edges), join_condition, "left")
        expanded = expanded.select(
            *scope, F.inline(F.array(current_state, neighbour_state))
        ).dropna(subset="node")
        visited = expanded.groupBy(*scope, "node").agg(*aggregations)
    return visited.drop("on_rim")


def _is_sparse(adjacency: DataFrame, scope: Sequence[str]) -> bool:
    out_degree = F.col("degree") / 2
    path_count, edge_count = (
        compute_degrees(adjacency, scope)
        .agg(F.sum(out_degree**2), F.sum(out_degree))
        .first()
    )
    return bool(edge_count) and path_count <= _MAX_SPARSE_DEGREE * edge_count


def _add_two_hop_edges(adjacency: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Add a shortcut for every two-edge path, keeping the minimum length per node pair."""
    first_hop = adjacency.withColumnsRenamed({"dst": "via", "length": "before"})
    paths = first_hop.join(adjacency.withColumnRenamed("src", "via"), [*scope, "via"])
    paths = paths.withColumn("length", F.col("before") + F.col("length")).select(
        adjacency.columns
    )
    combined = adjacency.union(paths).where(F.col("src") != F.col("dst"))
    return combined.groupBy(*scope, "src", "dst").agg(F.min("length").alias("length"))
