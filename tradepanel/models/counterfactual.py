"""Counterfactual bilateral trade flows in the absence of trade agreements."""

import math
from itertools import permutations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradepanel.models.poisson import fit_poisson
from tradepanel.storage.scratch import materialize, materialize_with_metrics, release
from tradepanel.trade.flows import FLOW_KEY

_STEPS_PER_CHECKPOINT = 10
_MAX_CHECKPOINTS = 500
# Maximum remaining relative error in a value, estimated from the observed convergence rate.
_TOLERANCE = 2e-5


def estimate_counterfactual_trade(bilateral: DataFrame) -> DataFrame:
    """Remove the estimated effect of agreements from each trade flow.

    ``direct_value`` removes only the effect of the pair's own agreement. ``counterfactual_value``
    also reallocates trade between partners to preserve each country's yearly export and import
    totals. Both are null if the effect cannot be estimated.
    """
    flows = materialize(bilateral.select(*FLOW_KEY, "rta", "trade_value"), "flows")
    rta_effect = fit_poisson(
        flows, "trade_value", "rta", ["importer", "exporter"]
    ).coefficient
    direct_value = F.col("trade_value") * F.exp(
        -F.lit(rta_effect).cast("double") * F.col("rta")
    )
    flows = flows.withColumn("direct_value", direct_value)
    if rta_effect is None:
        return flows.withColumn("counterfactual_value", F.col("direct_value"))

    factors = _fit_balancing_factors(flows)
    joined_df = flows
    for side in ("importer", "exporter"):
        side_factors = factors.where(F.col("node.side") == side).select(
            "node.year", "node.iso", "factor"
        )
        joined_df = joined_df.join(
            side_factors.toDF("year", side, f"{side}_factor"), ["year", side], "left"
        )
    value = F.col("direct_value") * F.col("importer_factor") * F.col("exporter_factor")
    value = F.coalesce(value, F.lit(0.0))
    return joined_df.select(*flows.columns, value.alias("counterfactual_value"))


def _fit_balancing_factors(flows: DataFrame) -> DataFrame:
    """Compute a ``factor`` per ``node`` (year, side, country) by iterative proportional fitting.

    Importers and exporters are alternately scaled to their totals. Updates use over-relaxation,
    tuned to the convergence rate observed so far (Young, 1954; Lehmann et al., 2022).
    """
    edges = materialize(_links(flows.where(F.col("trade_value") > 0)), "links")
    state = edges.where(F.isnotnull("total")).select("node", F.lit(1.0).alias("factor"))
    relaxation, prev_error = 1.0, None
    for _ in range(_MAX_CHECKPOINTS):
        prev_state = state
        for step in range(_STEPS_PER_CHECKPOINT):
            state = _update_scaling_factors(
                edges, state, ("importer", "exporter")[step % 2], relaxation
            )
        state, metrics = materialize_with_metrics(
            state, "factors", error=F.max("error")
        )
        release(prev_state)
        error = metrics["error"]
        error_ratio = error / prev_error if prev_error else 1
        if error <= max(
            _TOLERANCE * (1 - error_ratio ** (2 / _STEPS_PER_CHECKPOINT)), 1e-12
        ):
            release(edges)
            return state
        if error_ratio < 1:
            relaxation = _estimate_optimal_relaxation(
                relaxation, error_ratio ** (2 / _STEPS_PER_CHECKPOINT)
            )
        elif prev_error:
            relaxation = (1 + relaxation) / 2
        prev_error = error
    raise ArithmeticError("the trade totals could not be balanced")


def _links(flows: DataFrame) -> DataFrame:
    """Build edges in both directions per flow, plus a self-loop with each node's target ``total``."""
    nodes = (
        F.struct("year", F.lit(side).alias("side"), F.col(side).alias("iso"))
        for side in ("importer", "exporter")
    )
    endpoints = [
        F.struct(src.alias("node"), dst.alias("to")) for src, dst in permutations(nodes)
    ]
    edges = flows.select(F.inline(F.array(*endpoints)), "direct_value", "trade_value")
    self_loops = edges.groupBy("node").agg(
        F.sum(F.col("trade_value").cast("double")).alias("total")
    )
    return edges.drop("trade_value").unionByName(
        self_loops.withColumn("to", F.col("node")), True
    )


def _update_scaling_factors(
    edges: DataFrame, state: DataFrame, side: str, relaxation: float
) -> DataFrame:
    factor = F.col("factor")
    node_sums = (
        edges.join(state.select("node", factor).hint("shuffle_hash"), "node")
        .groupBy(F.col("to").alias("node"))
        .agg(
            F.sum(F.when(F.isnotnull("total"), factor)).alias("factor"),
            (F.sum("total") / F.sum(F.col("direct_value") * factor)).alias("wanted"),
        )
    )
    correction = F.col("wanted") / factor
    updated_factor = factor * F.when(
        F.col("node.side") == side, correction**relaxation
    ).otherwise(1)
    return node_sums.select(
        "node", updated_factor.alias("factor"), F.abs(F.log(correction)).alias("error")
    )


def _estimate_optimal_relaxation(relaxation: float, rate: float) -> float:
    """Estimate the optimal relaxation from the current one and its two-step convergence ``rate``."""
    if rate <= (relaxation - 1) ** 0.75:
        return relaxation
    unrelaxed_rate = (rate + relaxation - 1) ** 2 / (rate * relaxation**2)
    return 2 / (1 + math.sqrt(1 - unrelaxed_rate))
