"""Community detection using the Louvain method with parallel node moves.

In the local moving phase, nodes move to the neighbouring community with the highest modularity
gain. After convergence, each community is aggregated into one node of a smaller graph and the
process repeats (Blondel, Guillaume, Lambiotte and Lefebvre, 2008).
"""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradepanel.graphs.components import connected_components
from tradepanel.graphs.edges import symmetrize_edges, compute_degrees, relabel
from tradepanel.operators.joins import enable_skew_join
from tradepanel.storage.scratch import (
    promote_to_outer_scope,
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    release,
    temporary_scratch,
)

# Modularity gains at or below this threshold are ignored. Modularity itself is at most 1.
_MIN_MODULARITY_GAIN = 1e-4
# Consecutive iterations without a gain before a graph enters conservative mode, and then stops.
_IDLE_WHILE_BOLD, _IDLE_AT_MOST = 2, 4


@temporary_scratch()
def communities(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Return each non-isolated ``node`` with its ``community`` and the community ``size``.

    A community is identified by its minimum node ID. Aggregation levels are added until modularity
    stops improving. The result is deterministic, and every community is connected.
    """
    # Hashing orders the labels pseudo-randomly, which determines tie-breaking and move scheduling.
    adjacency = symmetrize_edges(edges, scope).withColumns(
        {"src": F.xxhash64("src"), "dst": F.xxhash64("dst"), "weight": F.lit(1.0)}
    )
    membership = compute_degrees(edges, scope).select(
        *scope, "node", F.xxhash64("node").alias("label")
    )
    while True:
        labels, label_count = materialize_with_count(
            _run_local_moving(adjacency, scope), "labels"
        )
        if not label_count:
            break
        membership = relabel(membership, "label", labels, scope)
        adjacency = adjacency.join(
            labels.select(*scope).distinct(), list(scope), "left_semi"
        )
        contracted = relabel(
            relabel(adjacency, "src", labels, scope), "dst", labels, scope
        )
        contracted = contracted.groupBy(*scope, "src", "dst").agg(
            F.sum("weight").alias("weight")
        )
        adjacency = materialize(contracted, "links")

    # A community becomes disconnected if a cut vertex leaves it, so split it into its components.
    membership = materialize(membership, "members")
    components = connected_components(
        membership, filter_intra_community_edges(edges, membership, scope), scope
    )
    return promote_to_outer_scope(components).withColumnRenamed(
        "component", "community"
    )


def filter_intra_community_edges(
    edges: DataFrame, labels: DataFrame, scope: Sequence[str]
) -> DataFrame:
    """Return the edges whose endpoints have the same ``label``."""
    labels = labels.select(*scope, "node", "label")
    return (
        edges.join(labels.toDF(*scope, "src", "label"), [*scope, "src"])
        .join(
            labels.toDF(*scope, "dst", "label"), [*scope, "dst", "label"], "left_semi"
        )
        .select(edges.columns)
    )


def _init_singleton_communities(
    adjacency: DataFrame, scope: Sequence[str]
) -> DataFrame:
    """Put each node in its own community, with its weighted degree and initial graph state."""
    nodes = adjacency.groupBy(*scope, F.col("src").alias("node")).agg(
        F.sum("weight").alias("degree")
    )
    volumes = nodes.groupBy(*scope).agg(F.sum("degree").alias("volume"))
    label_columns = {"label": F.col("node"), "record_label": F.col("node")}
    state_columns = {
        "record": F.lit(0.0),
        "idle": F.lit(-1),
        "careful": F.lit(False),
        "done": F.lit(False),
    }
    return nodes.join(enable_skew_join(volumes), list(scope)).withColumns(
        label_columns | state_columns
    )


def _run_local_moving(adjacency: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Return the best ``label`` found for each ``node``, for graphs whose modularity improves.

    A graph is iterated until no move yields a gain or its best modularity stops improving.
    Modularity is bounded by 1, so the loop terminates. Converged graphs are skipped in later
    iterations.
    """
    nodes = checkpoint = materialize(
        _init_singleton_communities(adjacency, scope), "units"
    )
    for iteration in count():
        moves = _find_best_labels(adjacency, nodes.where(~F.col("done")), scope)
        moves = moves.unionByName(nodes.where("done"), allowMissingColumns=True)
        moves, metrics = materialize_with_metrics(
            moves, "units", gain=F.sum(_to_modularity_gain("advantage"))
        )
        release(checkpoint)
        checkpoint = moves
        state = _update_convergence_state(moves, scope)
        if (metrics["gain"] or 0) <= _MIN_MODULARITY_GAIN:
            improved = state.where(F.col("record") > _MIN_MODULARITY_GAIN)
            return improved.select(*scope, "node", F.col("record_label").alias("label"))
        nodes = _apply_moves(state, scope, iteration).select(nodes.columns)


def _to_modularity_gain(column: str) -> Column:
    return 2 * F.col(column) / F.col("volume") ** 2


def _update_convergence_state(moves: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Update each graph's best gain over singletons (``record``), best labels and stop state."""
    graph_gains = moves.groupBy(*scope).agg(
        F.sum(_to_modularity_gain("worth") / 2).alias("gain"),
        F.sum(_to_modularity_gain("advantage")).alias("pending"),
    )
    gain, best_gain = F.col("gain"), F.col("record")
    idle_count = F.when(gain > best_gain + _MIN_MODULARITY_GAIN, 0).otherwise(
        F.col("idle") + 1
    )
    # The epsilon stops floating-point summation error from breaking ties between equal results.
    is_new_best = gain > best_gain + 1e-12
    return moves.join(enable_skew_join(graph_gains), list(scope)).withColumns(
        {
            "record": F.when(is_new_best, gain).otherwise(best_gain),
            "record_label": F.when(is_new_best, F.col("label")).otherwise(
                F.col("record_label")
            ),
            "idle": idle_count,
            "careful": F.col("careful") | (idle_count >= _IDLE_WHILE_BOLD),
            "done": F.col("done")
            | (idle_count >= _IDLE_AT_MOST)
            | (F.col("pending") <= _MIN_MODULARITY_GAIN),
        }
    )


def _apply_moves(moves: DataFrame, scope: Sequence[str], iteration: int) -> DataFrame:
    """Apply a subset of the candidate moves in parallel.

    Iterations alternate between moves to higher and lower labels, so two nodes cannot keep
    swapping. Aggressive mode also allows any move to a community with a higher total degree, and
    does not limit how many nodes join one. This merges a dense cluster at once but can overshoot.
    In conservative mode (``careful``), a move is guaranteed only if it still yields a gain after
    all other candidates have joined; otherwise it is accepted with proportional probability. A node
    that scores best as a singleton may always leave its community.
    """
    move_gain = F.col("advantage")
    degree = F.col("degree")
    is_allowed_direction = (F.col("best") > F.col("label")) == (iteration % 2 == 0)
    is_eligible = (move_gain > 0) & (
        is_allowed_direction | F.col("is_heavier") & ~F.col("careful")
    )
    incoming_degrees = (
        moves.where(is_eligible)
        .groupBy(*scope, "best")
        .agg(F.sum(degree).alias("crowd"))
    )
    uniform_sample = F.xxhash64("node", F.lit(iteration)) / 2.0**64 + 0.5
    is_accepted = ~F.col("careful") | (
        move_gain > uniform_sample * degree * (F.col("crowd") - degree)
    )
    new_label = (
        F.when(F.col("best").isNull(), F.xxhash64("node", "label"))
        .when(is_eligible & is_accepted, F.col("best"))
        .otherwise(F.col("label"))
    )
    return moves.join(
        enable_skew_join(incoming_degrees), [*scope, "best"], "left"
    ).withColumn("label", new_label)


def _find_best_labels(
    adjacency: DataFrame, nodes: DataFrame, scope: Sequence[str]
) -> DataFrame:
    """Add each node's current score (``worth``), ``best`` community and move gain (``advantage``).

    Ties favour the current community. ``best`` is null if the node scores best as a singleton.
    """
    labels = nodes.select(
        *scope, F.col("node").alias("dst"), F.col("label").alias("option")
    )
    neighbour_edges = adjacency.where(F.col("src") != F.col("dst")).join(
        labels, [*scope, "dst"]
    )
    current_communities = nodes.select(*scope, "node", "label", F.lit(0.0))
    candidates = (
        neighbour_edges.select(*scope, F.col("src").alias("node"), "option", "weight")
        .union(current_communities)
        .groupBy(*scope, "node", "option")
        .agg(F.sum("weight").alias("weight"))
    )
    by_community = nodes.groupBy(*scope, F.col("label").alias("option"))
    community_degrees = by_community.agg(F.sum("degree").alias("mass"))
    is_current = F.col("option") == F.col("label")
    degree_excluding_node = F.col("mass") - F.when(
        is_current, F.col("degree")
    ).otherwise(0)
    gain = F.col("weight") * F.col("volume") - F.col("degree") * degree_excluding_node
    best_candidate = F.max(F.struct(gain, is_current, "option", "mass"))
    current_gain = F.max(F.when(is_current, gain))
    return (
        candidates.join(enable_skew_join(community_degrees), [*scope, "option"])
        .join(nodes, [*scope, "node"])
        .groupBy(*nodes.columns)
        .agg(
            current_gain.alias("worth"),
            F.when(F.max(gain) >= 0, best_candidate["option"]).alias("best"),
            (best_candidate["mass"] > F.max(F.when(is_current, F.col("mass")))).alias(
                "is_heavier"
            ),
            (F.greatest(F.max(gain), F.lit(0)) - current_gain).alias("advantage"),
        )
    )
