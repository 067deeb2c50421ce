"""NumPy and Arrow helpers for the work inside a task."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Working arrays take up to fifty times the bytes of their input, so tasks take it in slices.
SLICE_BYTES = 2 << 20


class Ragged(NamedTuple):
    """One list of numbers per row, as all ``values`` in a row and the ``lengths`` of the lists."""

    values: np.ndarray
    lengths: np.ndarray

    def offsets(self) -> np.ndarray:
        return lengths_to_offsets(self.lengths)

    def owners(self) -> np.ndarray:
        """The row of each value."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths)

    def positions(self) -> np.ndarray:
        """The place of each value in its list."""
        return np.arange(len(self.values)) - np.repeat(
            self.offsets()[:-1], self.lengths
        )

    def sums(self, addends: np.ndarray) -> np.ndarray:
        """Per row, the sum of integers that stand in line with ``values``."""
        return np.diff(lengths_to_offsets(addends)[self.offsets()])

    def where(self, mask: np.ndarray) -> "Ragged":
        return Ragged(self.values[mask], self.sums(mask))

    def sorted(self) -> "Ragged":
        values = self.values.copy()
        for start, stop in pairwise(self.offsets().tolist()):
            values[start:stop].sort()
        return Ragged(values, self.lengths)

    def distinct(self) -> "Ragged":
        """Each list as an ascending set."""
        ordered = self.sorted()
        return ordered.where(run_start_mask(self.owners(), ordered.values))

    def to_arrow(self) -> pa.ListArray:
        return list_array(pa.array(self.values), self.lengths)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive runs of these lengths start, and where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """A mask of the entries that differ from the one before in any column."""
    starts = np.zeros(len(columns[0]), bool)
    starts[:1] = True
    for column in columns:
        starts[1:] |= column[1:] != column[:-1]
    return starts


def split_spans_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Consecutive spans of items whose sizes exceed ``limit`` by one item at most."""
    starts = np.flatnonzero(run_start_mask(lengths_to_offsets(sizes)[:-1] // limit))
    return pairwise([*starts.tolist(), len(sizes)])


def lookup_sorted(
    keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, default: int
) -> np.ndarray:
    """The values of the ``wanted`` ones among ascending ``keys``."""
    if not len(keys):
        return np.full(len(wanted), default)
    places = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[places] == wanted, values[places], default)


def hash_columns(*columns: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each entry's integers, in their order."""
    state = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        # The increment, shifts and multipliers of SplitMix64.
        state += column.view(np.uint64) + 0x9E3779B97F4A7C15
        for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            state ^= state >> shift
            state *= multiplier
        state ^= state >> 31
    return state.view(np.int64)


def list_array(values: pa.Array, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.RecordBatch.from_pydict(fields).to_struct_array()


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """The bytes of ``data``, cut at byte ``offsets``, without a copy."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def get_byte_view(values: pa.Array) -> Ragged:
    """The bytes of each string or binary value, without a copy. None may be null."""
    values = values.cast(pa.binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int32)[
        values.offset : values.offset + len(values) + 1
    ]
    return Ragged(
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]], np.diff(offsets)
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The rows again, in batches where ``column`` exceeds ``limit`` bytes by one row at most."""
    for batch in batches:
        for start, stop in _spans(batch[column], limit):
            yield batch[start:stop]


def sliced_udf(
    function: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """An Arrow UDF that calls ``function`` on slices sized by the bytes of its first argument."""

    def on_slices(*columns: pa.Array) -> pa.Array:
        spans = _spans(columns[0], SLICE_BYTES)
        return pa.concat_arrays(
            [function(*(one[a:b] for one in columns)) for a, b in spans]
        )

    return F.arrow_udf(on_slices, return_type)


def _spans(values: pa.Array, limit: int) -> Iterator[tuple[int, int]]:
    return split_spans_by_size(pc.binary_length(values).fill_null(0).to_numpy(), limit)
