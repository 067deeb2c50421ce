"""Document-level feature hashing of words, word shapes and repetition."""

import numpy as np
import pyarrow as pa

from tradepanel.llm.common.arrays import (
    Ragged,
    get_byte_view,
    hash_columns,
    run_start_mask,
)
from tradepanel.llm.common.words import (
    hash_strings,
    hash_shingles,
    split_words,
    normalize_words,
)
from tradepanel.llm.quality.red_flags import has_red_flag

# Word shapes map letters and digits to their character class, and non-ASCII bytes to lowercase.
# All other bytes map to themselves.
_CHAR_CLASSES = np.arange(256)
_CHAR_CLASSES[ord("a") : ord("z") + 1] = _CHAR_CLASSES[128:] = ord("a")
_CHAR_CLASSES[ord("A") : ord("Z") + 1] = ord("A")
_CHAR_CLASSES[ord("0") : ord("9") + 1] = ord("0")

# Feature ids for a consecutively repeated word and for a phrase repeated within the text.
_STUTTER, _ECHO = 0, 1
_PHRASE_WORDS = 4
_FEATURE_BITS = 31
# Word features set the top bit and are downweighted, as they are numerous and prone to overfitting.
_WORD_BIT = 1 << _FEATURE_BITS - 1
_WORD_SCALE = 0.5


def extract_hashed_features(texts: pa.Array) -> tuple[Ragged, np.ndarray]:
    """Return each text's distinct features as 31-bit hashes, and their corresponding values.

    Each value is sqrt(feature count / word count). This keeps the vector norm roughly independent
    of text length and prevents frequent words from dominating rare ones.
    """
    words = split_words(texts)
    word_hashes = words.spread(hash_strings(normalize_words(words.distinct)))
    shapes = words.spread(_hash_word_shapes(words.distinct))
    shingles = hash_shingles(word_hashes, _PHRASE_WORDS).sorted()
    word_row_bits = word_hashes.owners() << _FEATURE_BITS
    shingle_row_bits = shingles.owners() << _FEATURE_BITS
    mask = _WORD_BIT - 1
    feature_keys = [
        word_row_bits | _WORD_BIT | word_hashes.values & mask,
        word_row_bits | shapes.values & mask,
        word_row_bits[~run_start_mask(word_row_bits, word_hashes.values)] | _STUTTER,
        shingle_row_bits[~run_start_mask(shingle_row_bits, shingles.values)] | _ECHO,
    ]
    keys, counts = np.unique(np.concatenate(feature_keys), return_counts=True)
    row_indices = keys >> _FEATURE_BITS
    hashes = (keys & (_WORD_BIT | mask)).astype(np.int32)
    values = np.sqrt(counts / word_hashes.lengths[row_indices]) * np.where(
        hashes > mask, _WORD_SCALE, 1
    )
    return Ragged(
        hashes, np.bincount(row_indices, minlength=len(texts))
    ), values.astype(np.float32)


def filter_word_features(features: np.ndarray) -> np.ndarray:
    return features[features >= _WORD_BIT]


def build_model_inputs(
    features: Ragged, values: np.ndarray, red_flags: np.ndarray, num_features: int
) -> tuple[Ragged, np.ndarray]:
    """Map feature hashes to ``num_features`` indices, reserving the last as a red-flag indicator."""
    is_flagged = has_red_flag(features, red_flags)
    starts = features.offsets()[:-1][is_flagged]
    indices = np.insert(
        features.values % (num_features - 1), starts, num_features - 1
    ).astype(np.intp)
    return Ragged(indices, features.lengths + is_flagged), np.insert(values, starts, 1)


def _hash_word_shapes(words: pa.Array) -> np.ndarray:
    """Hash the character classes of each word's first byte and last two bytes."""
    data = get_byte_view(words)
    starts = data.offsets()[:-1]
    stops = data.offsets()[1:]
    positions = starts, np.maximum(stops - 2, starts), stops - 1
    return hash_columns(
        *(_CHAR_CLASSES[data.values[position]] for position in positions)
    )
