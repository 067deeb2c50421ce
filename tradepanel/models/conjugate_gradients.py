"""Solving a large sparse system whose matrix and vectors stay in tables.

A matrix has rows (``level``, ``to``, ``weight``). A table of vectors has one row per ``level`` and
one column per vector. Only inner products are collected.
"""

from collections.abc import Sequence
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradepanel.storage.scratch import (
    materialize_with_count,
    materialize_with_metrics,
    release,
)

_TOLERANCE = 1e-7


def multiply(matrix: DataFrame, vectors: DataFrame, names: Sequence[str]) -> DataFrame:
    products = (F.sum(F.col("weight") * F.col(name)).alias(name) for name in names)
    return (
        matrix.join(vectors, "level").groupBy(F.col("to").alias("level")).agg(*products)
    )


def inner_products(
    rows: DataFrame, left: Sequence[Column], right: Sequence[Column]
) -> np.ndarray:
    sums = rows.agg(
        *(F.sum(one * other) for one, other in product(left, right))
    ).first()
    return np.reshape(tuple(sums), (len(left), len(right)))


def inverse_quadratic_form(
    factors: Sequence[DataFrame],
    targets: DataFrame,
    names: Sequence[str],
    noise: np.ndarray,
) -> np.ndarray:
    """B' X, where A X = B is a consistent semi-definite system and A the product of ``factors``.

    ``targets`` holds B, and a preconditioning diagonal ``n``. A squared residual below ``noise``
    counts as zero. The iteration needs one set of sums per step (Chronopoulos and Gear, 1989), so a
    step is one job. Its error enters the result only squared.
    """
    start = {
        f"{part}_{name}": F.col(name)
        for part, name in product(("target", "rest"), names)
    }
    for part, name in product(("solution", "direction", "image"), names):
        start[f"{part}_{name}"] = F.lit(0.0)
    stored, size = materialize_with_count(
        targets.withColumns(start).drop(*names), "vectors"
    )
    hints = {name: F.col(f"rest_{name}") / F.col("n") for name in names}
    sums = {
        f"error_{name}": F.sum(hints[name] * F.col(f"rest_{name}")) for name in names
    }
    sums |= {f"bend_{name}": F.sum(hints[name] * F.col(name)) for name in names}
    state = stored
    goal = None
    error = np.inf
    length = 1.0

    for _ in range(10 * size + 100):
        images = state.withColumns(hints).select("level", *names)
        for factor in factors:
            images = multiply(factor, images, names)
        state, found = materialize_with_metrics(
            state.join(images, "level"), "vectors", **sums
        )
        release(stored)
        stored, earlier_error = state, error
        error, bend = np.reshape([found[name] for name in sums], (2, -1))
        goal = np.maximum(error * _TOLERANCE**2, noise) if goal is None else goal
        if not (active := error > goal).any():
            corrected = [
                F.col(f"target_{name}") + F.col(f"rest_{name}") for name in names
            ]
            form = inner_products(
                state, corrected, [F.col(f"solution_{name}") for name in names]
            )
            return (form + form.T) / 2
        with np.errstate(all="ignore"):
            momentum = np.where(active, error / earlier_error, 0)
            length = np.where(active, error / (bend - momentum * error / length), 0)
        updates: dict[str, Column] = {}
        for name, *step in zip(names, momentum.tolist(), length.tolist(), strict=True):
            updates |= _update_vector_state(name, hints[name], *step)
        state = state.withColumns(updates).drop(*names)
    raise ArithmeticError("conjugate gradients did not converge")


def _update_vector_state(
    name: str, hint: Column, momentum: float, length: float
) -> dict[str, Column]:
    """One vector's state after a step. The column ``name`` holds the matrix times the ``hint``."""
    direction = hint + momentum * F.col(f"direction_{name}")
    image = F.col(name) + momentum * F.col(f"image_{name}")
    return {
        f"direction_{name}": direction,
        f"image_{name}": image,
        f"solution_{name}": F.col(f"solution_{name}") + length * direction,
        f"rest_{name}": F.col(f"rest_{name}") - length * image,
    }
