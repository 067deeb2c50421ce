"""PageRank with a guaranteed per-node error bound."""

from collections.abc import Iterator, Sequence
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradepanel.graphs.edges import symmetrize_edges, compute_degrees
from tradepanel.storage.scratch import materialize, materialize_with_metrics, release

_STEPS_PER_CHECKPOINT = 5
_MAX_CHECKPOINTS = 200


def pagerank(
    edges: DataFrame,
    scope: Sequence[str],
    damping: float = 0.85,
    tolerance: float = 5e-4,
) -> DataFrame:
    """Return each non-isolated node's ``degree`` and ``score``; scores sum to 1 per graph.

    Iteration stops once every node's residual is at most ``tolerance`` times its teleport
    probability. The inverse of the system matrix is non-negative, so the relative error of every
    score is then at most ``tolerance``. An undirected graph has a real spectrum, which lets
    Chebyshev acceleration converge in about a third of the steps of power iteration.
    """
    nodes = materialize(_init_scores(edges, scope, damping), "nodes")
    transitions = materialize(
        _build_transition_edges(edges, nodes, scope, damping), "links"
    )
    state = nodes.select(*scope, "node", "score", F.col("score").alias("previous"))
    factors = _chebyshev_factors(damping)
    for _ in range(_MAX_CHECKPOINTS):
        previous_state = state
        for factor in islice(factors, _STEPS_PER_CHECKPOINT):
            state = _update_scores(transitions, state, scope, factor)
        state, metrics = materialize_with_metrics(
            state, "scores", residual=F.max("residual")
        )
        release(previous_state)
        if (metrics["residual"] or 0) <= tolerance:
            release(transitions)
            scores = state.select(*scope, "node", F.col("plain").alias("score"))
            return nodes.select(*scope, "node", "degree").join(scores, [*scope, "node"])
    raise ArithmeticError(f"PageRank did not reach a tolerance of {tolerance}")


def _init_scores(edges: DataFrame, scope: Sequence[str], damping: float) -> DataFrame:
    nodes = compute_degrees(edges, scope)
    graph_sizes = nodes.groupBy(*scope).agg(
        F.count("*").alias("n"), F.sum("degree").alias("volume")
    )
    teleport = (1 - damping) / F.col("n")
    score = teleport + damping * F.col("degree") / F.col("volume")
    return nodes.join(graph_sizes, list(scope)).select(
        *scope, "node", "degree", teleport.alias("teleport"), score.alias("score")
    )


def _build_transition_edges(
    edges: DataFrame, nodes: DataFrame, scope: Sequence[str], damping: float
) -> DataFrame:
    """Return the edges with damped transition weights, plus a null-weight self-loop per node.

    The self-loop carries a node's own state through the aggregation, which avoids a second join.
    """
    src_nodes = nodes.withColumnRenamed("node", "src")
    adjacency = symmetrize_edges(edges, scope).join(src_nodes, [*scope, "src"])
    self_loops = src_nodes.select(*scope, "src", F.col("src").alias("dst"), "teleport")
    weighted_edges = adjacency.select(
        *scope, "src", "dst", (damping / F.col("degree")).alias("weight")
    )
    return weighted_edges.unionByName(self_loops, allowMissingColumns=True)


def _update_scores(
    transitions: DataFrame, state: DataFrame, scope: Sequence[str], factor: float
) -> DataFrame:
    is_self_loop = F.col("teleport").isNotNull()
    # The state is already partitioned by node, and the edge shuffle is reused across steps.
    src_scores = state.select(*scope, F.col("node").alias("src"), "score", "previous")
    aggregated = (
        transitions.join(src_scores.hint("shuffle_hash"), [*scope, "src"])
        .groupBy(*scope, F.col("dst").alias("node"))
        .agg(
            F.sum(F.coalesce("teleport", F.col("weight") * F.col("score"))).alias(
                "plain"
            ),
            F.sum("teleport").alias("teleport"),
            F.sum(F.when(is_self_loop, F.col("score"))).alias("current"),
            F.sum(F.when(is_self_loop, F.col("previous"))).alias("earlier"),
        )
    )
    unaccelerated = F.col("plain")
    current = F.col("current")
    previous = F.col("earlier")
    return aggregated.select(
        *scope,
        "node",
        unaccelerated,
        (previous + factor * (unaccelerated - previous)).alias("score"),
        current.alias("previous"),
        (F.abs(unaccelerated - current) / F.col("teleport")).alias("residual"),
    )


def _chebyshev_factors(spectral_radius: float) -> Iterator[float]:
    """Yield over-relaxation factors for an iteration with eigenvalues within ``spectral_radius``."""
    yield 1.0
    factor = 2.0
    while True:
        factor = 1 / (1 - spectral_radius**2 * factor / 4)
        yield factor
