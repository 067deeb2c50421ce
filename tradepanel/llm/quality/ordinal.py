"""Cumulative-link regression (McCullagh, 1980): P(grade > k) = sigmoid(score - threshold[k])."""

from collections import deque
from collections.abc import Callable

import numpy as np

from tradepanel.llm.common.arrays import Ragged

_LBFGS_HISTORY_SIZE = 10
_TOLERANCE = 1e-4
# Rough estimate of p (1 - p) for a fitted rating. Only affects convergence speed.
_TYPICAL_VARIANCE = 0.01


def linear_scores(
    features: Ragged, values: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the dot product of each row's sparse feature vector with the weights."""
    scores = np.zeros(len(features.lengths))
    is_nonempty = features.lengths > 0
    products = weights.take(features.values)
    products *= values
    scores[is_nonempty] = np.add.reduceat(
        products, features.offsets()[:-1][is_nonempty]
    )
    return scores


def tail_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return P(level >= k) for each score and each level k, in ascending order of k."""
    return _sigmoid(scores[:, None] - np.concatenate([[-np.inf], thresholds]))


def fit(
    features: Ragged,
    values: np.ndarray,
    levels: np.ndarray,
    num_features: int,
    penalty: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit ``num_features`` weights and the thresholds to the zero-based ordinal labels ``levels``.

    Minimizes the negative log-likelihood plus an L2 term, ``penalty / 2`` times the squared weights.
    Thresholds are parameterized as the first threshold and log gaps, which keeps them ordered.
    """
    num_thresholds = int(levels.max(initial=0))
    if not num_thresholds:
        return np.zeros(num_features), np.zeros(0)

    def unpack_thresholds(params: np.ndarray) -> np.ndarray:
        return np.cumsum([params[num_features], *np.exp(params[num_features + 1 :])])

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:num_features]
        cutpoints = np.array([-np.inf, *unpack_thresholds(params), np.inf])
        scores = linear_scores(features, values, weights)
        logit_below = cutpoints[levels] - scores
        logit_above = scores - cutpoints[levels + 1]
        # Use sigmoid(a) - sigmoid(b) = sigmoid(a) sigmoid(-b) (1 - exp(b - a)) to avoid cancellation.
        gap_factor = -np.expm1(-np.diff(cutpoints))[levels]
        loss = np.sum(
            np.logaddexp(0, logit_below)
            + np.logaddexp(0, logit_above)
            - np.log(gap_factor)
        )

        prob_below = _sigmoid(logit_below)
        prob_above = _sigmoid(logit_above)
        gap_term = 1 / gap_factor - 1
        entry_grad = np.repeat(prob_above - prob_below, features.lengths)
        entry_grad *= values
        weight_grad = (
            np.bincount(features.values, entry_grad, num_features) + penalty * weights
        )
        cutpoint_grad = np.bincount(levels, prob_below + gap_term)[1:]
        cutpoint_grad -= np.bincount(levels, prob_above + gap_term)[:-1]
        gap_grad = np.cumsum(cutpoint_grad[::-1])[::-1] * [
            1,
            *np.exp(params[num_features + 1 :]),
        ]
        return loss + penalty / 2 * weights @ weights, np.concatenate(
            [weight_grad, gap_grad]
        )

    # Diagonal preconditioner: frequent features have far higher curvature, so start with smaller steps.
    sum_squares = np.append(
        np.bincount(features.values, values**2, num_features),
        [len(levels)] * num_thresholds,
    )
    best_params = _minimise(
        loss_and_gradient, scales=1 / (penalty + _TYPICAL_VARIANCE * sum_squares)
    )
    return best_params[:num_features], unpack_thresholds(best_params)


def _minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], scales: np.ndarray
) -> np.ndarray:
    """Run L-BFGS from the origin until the loss, which must be non-negative, stops improving."""
    params = np.zeros_like(scales)
    loss, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    while True:
        step = _lbfgs_direction(gradient, history, scales)
        while (
            not (trial := objective(params + step))[0] <= loss + 1e-4 * gradient @ step
        ):
            step /= 2
        improvement = loss - trial[0]
        grad_diff = trial[1] - gradient
        params, (loss, gradient) = params + step, trial
        if improvement <= _TOLERANCE * max(loss, 1):
            return params
        if step @ grad_diff > 0:
            history.append((step, grad_diff))


def _lbfgs_direction(
    gradient: np.ndarray,
    history: deque[tuple[np.ndarray, np.ndarray]],
    scales: np.ndarray,
) -> np.ndarray:
    if not history:
        return -gradient * scales / max(np.sqrt(gradient**2 @ scales), 1)
    direction, alphas = -gradient, []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= scales * (step @ grad_diff / (grad_diff**2 @ scales))
    for step, grad_diff in history:
        direction += (alphas.pop() - grad_diff @ direction / (step @ grad_diff)) * step
    return direction


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
