"""Poisson regression of a yearly panel on one binary treatment, with unit and year fixed effects.

Given the other parameters, each unit's fixed effect equates its fitted and observed totals. The
unit effects can therefore be conditioned out, leaving the distribution of each unit's total across
years (Hausman, Hall and Griliches, 1984). That distribution depends only on which years are
observed and treated, so units with the same pattern are pre-aggregated. The treatment coefficient
and the year effects are then estimated by Newton's method, with one Spark job per iteration.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradepanel.session import register_pickle_by_value
from tradepanel.storage.scratch import materialize, materialize_with_metrics

register_pickle_by_value(__name__)

# Patterns are bitmasks with one bit per year, stored in signed 64-bit integers.
MAX_YEARS = 63

_MAX_ITERATIONS = 200
_MAX_STEP_SIZE = 3.0


@dataclass(frozen=True)
class PoissonFit:
    """Result of a Poisson fit. ``coefficient`` is None if there is no unique, finite MLE."""

    coefficient: float | None
    n_observations: int
    n_units: int


def fit_poisson(
    panel: DataFrame, outcome: str, treatment: str, unit_key: Sequence[str]
) -> PoissonFit:
    """Fit the model to a panel with one row per unit and year, excluding all-zero units and years."""
    value = F.col(outcome).cast("double").alias("value")
    is_treated = (F.col(treatment) == 1).alias("is_treated")
    observations = materialize(
        panel.select(*unit_key, "year", value, is_treated), "panel"
    )
    year_totals_df = observations.where(F.col("value") > 0).groupBy("year").sum("value")
    year_totals = dict(sorted(year_totals_df.collect()))
    if not year_totals:
        return PoissonFit(None, 0, 0)
    if len(year_totals) > MAX_YEARS:
        raise ValueError(f"the panel has more than {MAX_YEARS} years")

    patterns, totals = materialize_with_metrics(
        _aggregate_by_pattern(observations, unit_key, list(year_totals)),
        "patterns",
        observations=F.sum(F.col("n_units") * F.bit_count("observed")),
        units=F.sum("n_units"),
        treated=F.sum("treated_total"),
    )
    coefficient = None
    if _is_identified(patterns, len(year_totals)):
        coefficient = _maximise_likelihood(
            patterns, np.array([totals["treated"], *year_totals.values()])
        )
    return PoissonFit(coefficient, totals["observations"], totals["units"])


def _aggregate_by_pattern(
    observations: DataFrame, unit_key: Sequence[str], years: list[int]
) -> DataFrame:
    """Aggregate units by their bitmasks of ``observed``, ``treated`` and ``positive`` years."""
    year_index = (F.array_position(F.lit(years), F.col("year")) - 1).cast("int")
    year_bit = F.call_function("shiftleft", F.lit(1).cast("long"), year_index)

    def value_or_zero(condition: Column, value: Column) -> Column:
        return F.when(condition, value).otherwise(0)

    units = (
        observations.where(F.col("year").isin(years))
        .groupBy(*unit_key)
        .agg(
            F.bit_or(year_bit).alias("observed"),
            F.bit_or(value_or_zero(F.col("is_treated"), year_bit)).alias("treated"),
            F.bit_or(value_or_zero(F.col("value") > 0, year_bit)).alias("positive"),
            F.sum("value").alias("total"),
            F.sum(value_or_zero(F.col("is_treated"), F.col("value"))).alias(
                "treated_total"
            ),
        )
        .where(F.col("total") > 0)
    )
    # For always-treated units, the treatment is absorbed by the unit fixed effect.
    has_untreated_years = F.col("treated") != F.col("observed")
    return (
        units.withColumns(
            {
                c: value_or_zero(has_untreated_years, F.col(c))
                for c in ("treated", "treated_total")
            }
        )
        .groupBy("observed", "positive", "treated")
        .agg(
            F.count("*").alias("n_units"),
            F.sum("total").alias("total"),
            F.sum("treated_total").alias("treated_total"),
        )
    )


def _is_identified(patterns: DataFrame, n_years: int) -> bool:
    """Check that the likelihood decreases as the coefficient diverges in either direction.

    The check fails if the year effects can compensate so that, within each unit, no year's linear
    predictor increases relative to that of a year with a positive outcome. This is a system of
    difference constraints on the year effects, which is feasible if and only if its graph has no
    negative cycle. Negative cycles are detected with the Floyd-Warshall algorithm.
    """
    counts = _sum_over_batches(patterns, partial(_count_constraints, n_years=n_years))
    has_constraint = counts.reshape(2, n_years, 2, n_years) > 0
    treatment_diff = np.array([[0, -1], [1, 0]]).reshape(2, 1, 2, 1)
    for direction in (1, -1):
        distances = np.where(has_constraint, direction * treatment_diff, np.inf).min(
            axis=(0, 2)
        )
        for via in range(n_years):
            distances = np.minimum(distances, distances[:, [via]] + distances[[via], :])
        if (np.diag(distances) >= 0).all():
            return False
    return True


def _maximise_likelihood(patterns: DataFrame, observed_totals: np.ndarray) -> float:
    """Estimate the treatment coefficient by Newton's method with step halving.

    ``observed_totals`` holds the treated total, followed by each year's total.
    """
    n_params = len(observed_totals)
    grand_total = observed_totals[1:].sum()
    parameters = np.array([0, *np.log(observed_totals[1:] / grand_total)])
    step = np.zeros(n_params)
    best_log_likelihood = -np.inf
    for _ in range(_MAX_ITERATIONS):
        trial_params = parameters + step
        sums = _sum_over_batches(
            patterns, partial(_compute_likelihood_terms, parameters=trial_params)
        )
        log_likelihood = observed_totals @ trial_params - sums[0]
        if log_likelihood < best_log_likelihood - 1e-12 * grand_total:
            step /= 2
            continue
        parameters = trial_params
        best_log_likelihood = log_likelihood
        fitted = sums[1 : n_params + 1]
        hessian = sums[n_params + 1 :].reshape(n_params, n_params)
        gradient = observed_totals - fitted
        scale = 1 / np.sqrt(np.maximum(fitted, observed_totals))
        inverse = np.linalg.pinv(
            hessian * np.outer(scale, scale), rcond=1e-13, hermitian=True
        )
        step = scale * (inverse @ (scale * gradient))
        if abs(step[0]) < 1e-6 and gradient @ step < 1e-11 * grand_total:
            return float(parameters[0] + step[0])
        step *= min(1, _MAX_STEP_SIZE / np.abs(step).max())
    raise ArithmeticError("the Poisson fit did not converge")


def _sum_over_batches(
    patterns: DataFrame, batch_fn: Callable[[pa.RecordBatch], np.ndarray]
) -> np.ndarray:
    """Apply ``batch_fn`` to each Arrow batch and sum the resulting vectors element-wise."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for vector in map(batch_fn, batches):
            yield pa.record_batch({"slot": np.arange(vector.size), "value": vector})

    sums = (
        patterns.mapInArrow(compute_partial_sums, "slot long, value double")
        .groupBy("slot")
        .sum("value")
    )
    return np.array([total for _, total in sorted(sums.collect())])


def _count_constraints(batch: pa.RecordBatch, n_years: int) -> np.ndarray:
    """Count patterns per (positive year, observed year) pair, by each year's treatment status."""
    treated = _decode_year_bitmask(batch, "treated", n_years)

    def split_by_treatment(column: str) -> np.ndarray:
        year_mask = _decode_year_bitmask(batch, column, n_years)
        return np.hstack([year_mask * (1 - treated), year_mask * treated])

    return (split_by_treatment("positive").T @ split_by_treatment("observed")).ravel()


def _compute_likelihood_terms(
    batch: pa.RecordBatch, parameters: np.ndarray
) -> np.ndarray:
    """Return the weighted sum of log normalisers, its gradient and its Hessian as one flat vector."""
    n_years = len(parameters) - 1
    total = batch["total"].to_numpy()
    treated = _decode_year_bitmask(batch, "treated", n_years)
    observed = _decode_year_bitmask(batch, "observed", n_years) > 0
    linear_predictor = np.where(
        observed, parameters[0] * treated + parameters[1:], -np.inf
    )
    log_norm = np.logaddexp.reduce(linear_predictor, axis=1)
    shares = np.exp(linear_predictor - log_norm[:, None])
    means = np.column_stack([(shares * treated).sum(axis=1), shares])
    fitted = total @ means
    second_moments = np.diag(fitted)
    second_moments[0, 1:] = second_moments[1:, 0] = total @ (shares * treated)
    hessian = second_moments - (means.T * total) @ means
    return np.concatenate([[total @ log_norm], fitted, hessian.ravel()])


def _decode_year_bitmask(
    batch: pa.RecordBatch, column: str, n_years: int
) -> np.ndarray:
    return (batch[column].to_numpy()[:, None] >> np.arange(n_years) & 1).astype(float)
