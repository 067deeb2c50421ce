"""Succinct integer sequences that support vectorized random access without decompression."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tradepanel.llm.common.arrays import (
    Ragged,
    binary_array,
    get_byte_view,
    lengths_to_offsets,
)

# Lookup table of the set-bit positions in each byte value, least significant first.
_SET_BIT_POSITIONS = np.argsort(
    ~np.arange(256)[:, None] >> np.arange(8) & 1, axis=1, kind="stable"
)


class PackedInts:
    """Bit-packed integers, stored as offsets from the minimum at the smallest width that fits."""

    def __init__(self, parts: Iterator[np.ndarray]):
        self._least, self._width = next(parts).view(np.int64).tolist()
        data = next(parts)
        # Overlapping int64 views, one starting at each byte offset.
        self._windows = np.ndarray(len(data) - 7, np.int64, data, strides=1)

    @staticmethod
    def encode(values: np.ndarray) -> list[np.ndarray]:
        min_value = int(values.min()) if len(values) else 0
        deltas = values - min_value
        width = int(deltas.max(initial=0)).bit_length()
        if width > 56:
            raise ValueError("packed integers must lie within 2**56 of each other")
        bits = np.unpackbits(deltas.view(np.uint8).reshape(-1, 8), 1, width, "little")
        return [np.array([min_value, width]).view(np.uint8), _pack_padded_bits(bits)]

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        bit_offsets = indices * self._width
        windows = self._windows[bit_offsets >> 3] >> (bit_offsets & 7)
        return (windows & (1 << self._width) - 1) + self._least


class EliasFano:
    """A non-decreasing sequence of n integers below u, encoded in about 2 + log2(u / n) bits each.

    The low bits are bit-packed. The high bits are unary-coded: each possible high part has a
    bucket that starts with a zero, followed by a one for every value in that bucket.
    """

    def __init__(self, parts: Iterator[np.ndarray]):
        self._low_width, self._buckets = next(parts).view(np.int64).tolist()
        self._high = next(parts).view(np.uint64)
        self._low = PackedInts(parts)
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._high))
        self._zeros_before = 64 * np.arange(len(self._ones_before)) - self._ones_before

    @staticmethod
    def encode(values: np.ndarray) -> list[np.ndarray]:
        """Encode a non-empty sequence of non-negative integers as a list of byte buffers."""
        low_width = max((int(values[-1]) // len(values)).bit_length() - 1, 0)
        high = values >> low_width
        num_buckets = int(high[-1]) + 1
        bits = np.zeros(num_buckets + len(values), bool)
        bits[high + np.arange(1, len(values) + 1)] = True
        low = PackedInts.encode(values & (1 << low_width) - 1)
        return [
            np.array([low_width, num_buckets]).view(np.uint8),
            _pack_padded_bits(bits),
            *low,
        ]

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        high = self._select(indices, ones=True) - indices - 1
        return high << self._low_width | self._low[indices]

    def successors(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and a mask of exact matches."""
        buckets = np.minimum(targets >> self._low_width, self._buckets)
        low_bits = targets & (1 << self._low_width) - 1
        left = self._select(buckets, ones=False) - buckets
        bucket_end = self._select(buckets + 1, ones=False) - buckets - 1
        right = bucket_end.copy()
        active = np.flatnonzero(left < bucket_end)
        while len(active):
            mid = (left[active] + right[active]) >> 1
            is_below = self._low[mid] < low_bits[active]
            left[active[is_below]] = mid[is_below] + 1
            right[active[~is_below]] = mid[~is_below]
            active = active[left[active] < right[active]]
        return left, (left < bucket_end) & (self._low[left] == low_bits)

    def _select(self, ranks: np.ndarray, *, ones: bool) -> np.ndarray:
        """Return the position in the high bits of the one (or zero) with each zero-based rank."""
        prefix_counts = self._ones_before if ones else self._zeros_before
        word_indices = np.searchsorted(prefix_counts, ranks, "right") - 1
        words = self._high[word_indices] if ones else ~self._high[word_indices]
        ranks = (ranks - prefix_counts[word_indices]).astype(np.uint8)
        bit_offsets = np.zeros(len(ranks), np.uint8)
        for width in (32, 16, 8):
            lower_popcount = np.bitwise_count(words & (1 << width) - 1)
            in_upper_half = ranks >= lower_popcount
            ranks -= lower_popcount * in_upper_half
            shift = in_upper_half * np.uint8(width)
            words >>= shift
            bit_offsets += shift
        return (
            64 * word_indices
            + bit_offsets
            + _SET_BIT_POSITIONS[words.astype(np.uint8), ranks]
        )


def encode_varints(lists: Ragged) -> pa.BinaryArray:
    """Encode each list of non-negative integers as unsigned LEB128 varints."""
    values = lists.values
    sizes = np.ones(len(values), np.int8)
    for shift in range(7, int(values.max(initial=0)).bit_length(), 7):
        sizes += values >= 1 << shift
    offsets = lengths_to_offsets(sizes)
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(positions):
        has_more = values > 127
        data[positions] = values & 127 | has_more << 7
        values = values[has_more] >> 7
        positions = positions[has_more] + 1
    return binary_array(data, offsets[lists.offsets()])


def decode_varints(encoded: pa.Array) -> Ragged:
    data = get_byte_view(encoded)
    ends = np.flatnonzero(data.values < 128)
    values = data.values[ends].astype(np.int64)
    # For the first varint, index -1 wraps to the last byte, which never has a continuation bit.
    pending = np.flatnonzero(data.values[ends - 1] > 127)
    lookback = 1
    while len(pending):
        values[pending] = (
            values[pending] << 7 | data.values[ends[pending] - lookback] & 127
        )
        lookback += 1
        pending = pending[data.values[ends[pending] - lookback] > 127]
    return Ragged(values, np.diff(np.searchsorted(ends, data.offsets())))


def _pack_padded_bits(bits: np.ndarray) -> np.ndarray:
    """Pack bits into whole 64-bit words, padded with at least one trailing word of zeros."""
    data = np.packbits(bits, bitorder="little")
    return np.pad(data, (0, 8 + -len(data) % 8))
