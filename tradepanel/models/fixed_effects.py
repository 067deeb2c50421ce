"""Least squares with multi-way fixed effects, without expanding them into dummy variables."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement, product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradepanel.models.conjugate_gradients import (
    inner_products,
    inverse_quadratic_form,
    multiply,
)
from tradepanel.storage.scratch import (
    materialize,
    materialize_with_metrics,
    temporary_scratch,
)

# Thresholds for collinearity and rounding error, as fractions of a variable's sum of squares.
_RANK_TOLERANCE, _NOISE = 1e-10, 1e-22


@dataclass(frozen=True)
class LinearFit:
    """Result of a least squares fit. ``coefficients`` is None unless all of them are identified."""

    coefficients: dict[str, float] | None
    n_observations: int


@temporary_scratch()
def fit_least_squares(
    observations: DataFrame,
    outcome: str,
    regressors: Sequence[str],
    effects: Sequence[str],
) -> LinearFit:
    """Regress ``outcome`` on ``regressors`` with fixed effects for each column in ``effects``.

    The observations must not contain nulls. They are aggregated in one pass to sums per combination
    of fixed-effect levels. The fixed effects are then partialled out of the cross-products, leaving
    the normal equations for the regressors alone (Frisch-Waugh-Lovell theorem). The fixed effects
    stay distributed; only a few aggregates per pair of variables are collected to the driver.
    """
    if len(effects) < 2:
        raise ValueError("at least two sets of effects are needed")
    variables = [*regressors, outcome]
    cells, moments, n_observations = _aggregate_by_cell(
        observations, variables, effects
    )
    if not n_observations:
        return LinearFit(None, 0)

    residual = moments - _compute_explained_cross_products(
        cells, variables, effects, _NOISE * np.diag(moments)
    )
    scale = np.sqrt(np.diag(moments)[:-1])
    gram = residual[:-1, :-1]
    if (
        not scale.all()
        or np.linalg.eigvalsh(gram / np.outer(scale, scale))[0] < _RANK_TOLERANCE
    ):
        return LinearFit(None, n_observations)
    solution = np.linalg.solve(gram, residual[:-1, -1])
    return LinearFit(
        dict(zip(regressors, solution.tolist(), strict=True)), n_observations
    )


def _aggregate_by_cell(
    observations: DataFrame, variables: list[str], effects: Sequence[str]
) -> tuple[DataFrame, np.ndarray, int]:
    """Return counts and sums per fixed-effect cell, the cross-product matrix and the row count."""
    values = [F.col(name).cast("double") for name in variables]
    product_indices = {
        f"product_{i}_{j}": (i, j)
        for i, j in combinations_with_replacement(range(len(values)), 2)
    }
    level_labels = {
        name: F.concat(F.lit(f"{name}="), F.col(name).cast("string"))
        for name in effects
    }
    cells = observations.groupBy(*effects).agg(
        F.count("*").alias("n"),
        *(
            F.sum(value).alias(name)
            for name, value in zip(variables, values, strict=True)
        ),
        *(
            F.sum(values[i] * values[j]).alias(name)
            for name, (i, j) in product_indices.items()
        ),
    )
    cells, totals = materialize_with_metrics(
        cells.withColumns(level_labels),
        "cells",
        **{name: F.sum(name) for name in ("n", *product_indices)},
    )
    moments = np.zeros((len(values), len(values)))
    for name, (i, j) in product_indices.items():
        moments[i, j] = moments[j, i] = totals[name] or 0
    return cells, moments, totals["n"] or 0


def _compute_explained_cross_products(
    cells: DataFrame,
    variables: list[str],
    effects: Sequence[str],
    noise_floor: np.ndarray,
) -> np.ndarray:
    """Compute the cross-products of the variables' projections onto the fixed effects.

    The highest-cardinality fixed effect is absorbed exactly using its group means. This leaves a
    smaller, better-conditioned system in the remaining levels.
    """
    levels = cells.select(
        F.posexplode(F.array(*effects)).alias("set", "level"), "n", *variables
    )
    level_counts = {
        name: F.count_if(F.col("set") == index) for index, name in enumerate(effects)
    }
    levels = _sum_by_keys(levels, ["set", "level"], ["n", *variables])
    levels, level_counts = materialize_with_metrics(levels, "levels", **level_counts)
    absorbed_effect = max(effects, key=level_counts.get)
    is_absorbed = F.col("set") == effects.index(absorbed_effect)
    absorbed = levels.where(is_absorbed)
    remaining = levels.where(~is_absorbed)
    totals = [F.col(name) for name in variables]
    explained_by_means = inner_products(
        absorbed, totals, [total / F.col("n") for total in totals]
    )

    # The co-occurrence matrix maps the remaining effects to their sums over each level's rows.
    effect_pairs = [
        (src, dst) for src, dst in product(effects, effects) if src != absorbed_effect
    ]
    entries = (
        F.struct(F.col(src).alias("level"), F.col(dst).alias("to"))
        for src, dst in effect_pairs
    )
    entries = cells.select(F.inline(F.array(*entries)), F.col("n").alias("weight"))
    cooccurrence = materialize(
        _sum_by_keys(entries, ["level", "to"], ["weight"]), "gather"
    )
    # The demeaning matrix maps sums for all levels to the remaining levels, net of absorbed means.
    shares = cooccurrence.toDF("to", "level", "weight").join(absorbed, "level")
    shares = shares.select(
        "level", "to", (-F.col("weight") / F.col("n")).alias("weight")
    )
    demeaning = materialize(
        shares.union(remaining.select("level", "level", F.lit(1.0))), "demean"
    )

    rhs = multiply(demeaning, levels, variables).join(
        remaining.select("level", "n"), "level"
    )
    return explained_by_means + inverse_quadratic_form(
        (cooccurrence, demeaning), rhs, variables, noise_floor
    )


def _sum_by_keys(df: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    return df.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in columns))
