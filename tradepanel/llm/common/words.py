"""Word tokenization and shingling. A word is a run of characters other than ASCII whitespace."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from tradepanel.llm.common.arrays import Ragged, hash_columns

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


class EncodedWords(NamedTuple):
    """Dictionary-encoded texts: the ``distinct`` words, and each text's ``codes`` indexing them."""

    distinct: pa.Array
    codes: Ragged

    def spread(self, word_values: np.ndarray) -> Ragged:
        """Map each word of each text to its entry in ``word_values``, aligned with ``distinct``."""
        return Ragged(word_values[self.codes.values], self.codes.lengths)


def word_count(text: Column) -> Column:
    """Count the words in a text, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def split_words(texts: pa.Array) -> EncodedWords:
    token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    tokens = token_lists.flatten()
    # Leading or trailing whitespace produces an empty token.
    is_word = pc.binary_length(tokens).to_numpy() > 0
    lengths = Ragged(is_word, token_lists.value_lengths().to_numpy()).sums(is_word)
    encoded = tokens.filter(is_word).dictionary_encode()
    return EncodedWords(encoded.dictionary, Ragged(encoded.indices.to_numpy(), lengths))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    values = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values)
    ).view(np.int64)


def normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase ASCII letters and strip leading and trailing ASCII punctuation."""
    return pc.ascii_trim(pc.ascii_lower(words), string.punctuation)


def hash_words(texts: pa.Array) -> Ragged:
    """Hash every word after lowercasing ASCII letters."""
    words = split_words(pc.ascii_lower(texts))
    return words.spread(hash_strings(words.distinct))


def hash_shingles(words: Ragged, shingle_size: int) -> Ragged:
    """Hash every shingle of ``shingle_size`` words. A shorter non-empty text forms one shingle."""
    positions = words.positions()
    remaining = np.repeat(words.lengths, words.lengths) - positions
    shifted = (
        np.roll(words.values, -offset) * (remaining > offset)
        for offset in range(shingle_size)
    )
    return Ragged(hash_columns(*shifted), words.lengths).where(
        (remaining >= shingle_size) | (positions == 0)
    )
