"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradepanel.graphs.edges import symmetrize_edges, relabel
from tradepanel.operators.joins import enable_skew_join
from tradepanel.storage.scratch import materialize, materialize_with_count, release


def connected_components(
    nodes: DataFrame, edges: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Return each node with its ``component`` (the minimum node ID) and the component ``size``.

    Each iteration contracts a node into the neighbour with the smallest hash, shrinking the graph
    by a constant factor. The iteration count is therefore logarithmic even for long chains, and no
    adjacency list is ever collected in one place. The result does not depend on the hashes.
    """
    labels = nodes.select(*scope, "node", F.col("node").alias("root"))
    edges, edge_count = materialize_with_count(
        _deduplicate_edges(edges, scope), "edges"
    )
    checkpoints: list[DataFrame] = []
    while edge_count:
        representatives = materialize(
            _select_representatives(edges, scope, len(checkpoints)), "leaders"
        )
        labels = relabel(labels, "root", representatives, scope)
        contracted = relabel(
            relabel(edges, "src", representatives, scope), "dst", representatives, scope
        )
        contracted, edge_count = materialize_with_count(
            _deduplicate_edges(contracted, scope), "edges"
        )
        release(edges)
        edges = contracted
        checkpoints.append(representatives)

    labels = materialize(labels, "roots")
    components = labels.groupBy(*scope, "root").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    result = labels.join(enable_skew_join(components), [*scope, "root"])
    # Materialise the join, or the planner would estimate it as larger than the tables it joins to.
    result = materialize(
        result.select(*scope, "node", "component", "size"), "components"
    )
    release(edges, labels, *checkpoints)
    return result


def _deduplicate_edges(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    endpoints = F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias(
        "dst"
    )
    return (
        edges.where(F.col("src") != F.col("dst")).select(*scope, *endpoints).distinct()
    )


def _select_representatives(
    edges: DataFrame, scope: Sequence[str], iteration: int
) -> DataFrame:
    """Label each node with the minimum-hash node among itself and its neighbours.

    This alone would only halve a star graph, so on even iterations a leaf takes its neighbour's ID
    regardless of hash. Doing so on every iteration would let two adjacent leaves swap IDs forever.
    """
    src_hash = F.xxhash64(F.lit(iteration), "src")
    dst_hash = F.xxhash64(F.lit(iteration), "dst")
    min_hash_node = F.when(src_hash <= dst_hash, F.col("src")).otherwise(F.col("dst"))
    label = F.min_by(min_hash_node, F.least(src_hash, dst_hash))
    if iteration % 2 == 0:
        label = F.when(F.count("*") == 1, F.min("dst")).otherwise(label)
    by_node = symmetrize_edges(edges, scope).groupBy(*scope, F.col("src").alias("node"))
    return by_node.agg(label.alias("label"))
