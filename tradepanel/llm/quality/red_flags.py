"""Detect features whose presence alone rules out the top grade, such as a slur in a long text.

Frequency features miss these, since one word in a thousand barely changes a text's vector. They
are instead selected using the ratings and combined into one indicator feature for the regression.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tradepanel.llm.common.arrays import Ragged

# Minimum log-likelihood ratio for a red flag. Only one feature in many thousands reaches it by chance.
_MIN_EVIDENCE = 9
# To tolerate label noise, a red flag may occur in top-grade texts at this fraction of the base rate.
_MAX_TOLERATED_RATE = 0.03


def find_red_flags(features: Ragged, is_top_grade: np.ndarray) -> np.ndarray:
    """Return the sorted features that occur in many texts but almost never in top-grade ones.

    Duplicates of one low-quality text would turn all its rare words into red flags. To prevent this,
    each text splits one vote among its candidate features, and a red flag needs more than one vote.
    """
    in_top_grade = np.repeat(is_top_grade, features.lengths)
    if in_top_grade.all() or not in_top_grade.any():
        return features.values[:0]
    unique_features, counts = np.unique(features.values, return_counts=True)
    codes = np.searchsorted(unique_features, features.values)
    base_rate = in_top_grade.mean()
    rates = np.bincount(codes[in_top_grade], minlength=len(unique_features)) / counts
    log_likelihood_ratio = counts * (
        _relative_entropy(rates, base_rate)
        + _relative_entropy(1 - rates, 1 - base_rate)
    )
    is_candidate = (log_likelihood_ratio > _MIN_EVIDENCE) & (
        rates < _MAX_TOLERATED_RATE * base_rate
    )

    candidates = Ragged(codes, features.lengths).where(is_candidate[codes])
    votes = np.bincount(
        candidates.values,
        1 / candidates.lengths[candidates.owners()],
        len(unique_features),
    )
    return unique_features[votes > 1]


def has_red_flag(features: Ragged, red_flags: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the texts that contain at least one red flag."""
    is_flag = pc.is_in(features.values, pa.array(red_flags)).to_numpy(
        zero_copy_only=False
    )
    return features.sums(is_flag) > 0


def _relative_entropy(rates: np.ndarray, base_rate: float) -> np.ndarray:
    return rates * np.log(np.where(rates > 0, rates / base_rate, 1))
