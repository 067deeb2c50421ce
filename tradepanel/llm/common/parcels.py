"""Shuffle large numbers of small integer records as compressed packets.

One Spark row per word would be several times larger than the corpus itself. Instead, each task
packs all records with the same ``route`` (the shuffle key) into one compressed packet, stored in
the ``parcel`` column, and Spark groups the packets. The records that reach a route never depend on
how they were batched, so tasks are safe to retry.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from tradepanel.llm.common.arrays import (
    get_byte_view,
    hash_columns,
    run_start_mask,
    split_spans_by_size,
)

PACKET_SCHEMA = "route long, parcel binary"

# Number of consecutive keys whose partial sums share a route.
_KEYS_PER_BLOCK = 1024
# Maximum number of packets that a task partitions its records into.
_FAN_OUT = 1024
# Number of records a task unpacks at a time, and number it buffers before combining them.
_PORTION_RECORDS = 1 << 19
_PENDING_RECORDS = 1 << 20


@dataclass(frozen=True)
class PacketRouter:
    """Multi-stage shuffle that sends records to routes numbered from 0 to ``routes - 1``.

    Partitioning a task's records across millions of routes at once would need one packet per
    record. Instead, records are partitioned into at most about a thousand route ranges, and each
    range is shuffled together and partitioned again. This takes one shuffle for a thousand routes
    and three for a billion.
    """

    routes: int

    def send(self, routes: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
        """Pack records into packets for :meth:`deliver`. Runs inside a task."""
        return _build_packets(routes, columns, self._spans()[0])

    def deliver(self, packets_df: DataFrame) -> DataFrame:
        """Run the intermediate shuffles and return single-route packets for the final shuffle."""
        for span in self._spans()[1:]:
            packets_df = shuffle_by_route(packets_df).mapInArrow(
                partial(_forward_packets, span=span), PACKET_SCHEMA
            )
        return packets_df

    def send_sums(self, keys: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
        """Pre-aggregate values by key and pack them for :meth:`totals`. Runs inside a task."""
        keys, sums = _sum_by_key(np.stack([keys, values]))
        return self.send(
            hash_columns(keys // _KEYS_PER_BLOCK) % self.routes, keys, sums
        )

    def totals(self, packets_df: DataFrame, key: str, total: str) -> DataFrame:
        """Aggregate the partial sums into one ``total`` per ``key``."""

        def merge_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield pa.record_batch(
                list(reduce_packets(batches, 2, _sum_by_key)), [key, total]
            )

        return (
            self.deliver(packets_df)
            .groupBy("route")
            .applyInArrow(merge_partial_sums, f"{key} long, {total} long")
        )

    def _spans(self) -> list[int]:
        spans = [1]
        while spans[0] * _FAN_OUT < self.routes:
            spans.insert(0, spans[0] * _FAN_OUT)
        return spans


def shuffle_by_route(packets_df: DataFrame) -> DataFrame:
    """Repartition and sort packets by route. Spark may split a skewed route across tasks."""
    return packets_df.hint("rebalance", "route").sortWithinPartitions("route")


def pack(routes: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
    """Serialize records into one packet per distinct route, preserving order within each route.

    A packet contains the record count, a reference record, a mask of the byte positions where any
    record differs from the reference, and a separately entropy-coded byte plane for each of those
    positions.
    """
    order = np.argsort(routes, kind="stable")
    routes = routes[order]
    starts = np.flatnonzero(run_start_mask(routes))
    records = np.stack([column[order] for column in columns], axis=1, dtype=np.int64)
    header = records[:1].tobytes()
    records ^= records[:1].copy()
    diff_mask = (
        np.array([np.bitwise_or.reduce(column) for column in records.T]).view(np.uint8)
        > 0
    )
    header = bytes([len(columns)]) + np.packbits(diff_mask).tobytes() + header
    byte_planes = np.ascontiguousarray(records.view(np.uint8).T[diff_mask])

    # Raise the minimum match length: on this data, short matches cost more than they save.
    zstd_params = zstandard.ZstdCompressionParameters.from_level(1, min_match=7)
    compressor = zstandard.ZstdCompressor(compression_params=zstd_params)
    packets = []
    for start, stop in pairwise([*starts.tolist(), len(routes)]):
        stream = compressor.compressobj(len(byte_planes) * (stop - start))
        chunks = []
        for plane in byte_planes[:, start:stop]:
            chunks += stream.compress(plane), stream.flush(
                zstandard.COMPRESSOBJ_FLUSH_BLOCK
            )
        packets.append(
            b"".join([(stop - start).to_bytes(4), header, *chunks, stream.flush()])
        )
    return pa.record_batch(
        {"route": routes[starts], "parcel": pa.array(packets, pa.binary())}
    )


def unpack_packets(packets: pa.Array) -> np.ndarray:
    """Deserialize one or more packets into an array of shape (columns, records)."""
    decompressor = zstandard.ZstdDecompressor()
    arrays = []
    for packet in packets.to_pylist():
        count = int.from_bytes(packet[:4])
        width = packet[4]
        diff_mask = np.unpackbits(np.frombuffer(packet, np.uint8, width, 5)).view(bool)
        reference_record = np.frombuffer(packet, np.int64, width, 5 + width)
        byte_planes = np.frombuffer(
            decompressor.decompress(packet[5 + 9 * width :]), np.uint8
        )
        records = np.zeros((count, 8 * width), np.uint8)
        records.T[diff_mask] = byte_planes.reshape(-1, count)
        arrays.append((records.view(np.int64) ^ reference_record).T)
    shape = len(arrays[0]), sum(array.shape[1] for array in arrays)
    return np.concatenate(arrays, axis=1, out=np.empty(shape, np.int64))


def rebatch_packets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop null packets and yield the rest in batches with a bounded record count.

    Byte size is not a useful bound, since identical records compress to almost nothing.
    """
    for batch in map(pa.RecordBatch.drop_null, batches):
        packet_bytes = get_byte_view(batch["parcel"])
        counts = (
            packet_bytes.values[packet_bytes.offsets()[:-1, None] + np.arange(4)]
            .view(">u4")
            .ravel()
        )
        for start, stop in split_spans_by_size(counts, _PORTION_RECORDS):
            yield batch[start:stop]


def reduce_packets(
    batches: Iterable[pa.RecordBatch],
    width: int,
    combine: Callable[[np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce a route's records with ``combine``, holding little more than the result in memory."""
    buffered = [np.empty((width, 0), np.int64)]
    pending_count = 0
    for batch in rebatch_packets(batches):
        if pending_count > max(_PENDING_RECORDS, buffered[0].shape[1]):
            buffered = [combine(_concat_and_clear(buffered))]
            pending_count = 0
        buffered.append(unpack_packets(batch["parcel"]))
        pending_count += buffered[-1].shape[1]
    return combine(_concat_and_clear(buffered))


def _build_packets(
    routes: np.ndarray, columns: Iterable[np.ndarray], span: int
) -> pa.RecordBatch:
    """Build one packet per range of ``span`` routes. Records store their route until the last hop."""
    return (
        pack(routes, *columns) if span == 1 else pack(routes // span, routes, *columns)
    )


def _forward_packets(
    batches: Iterator[pa.RecordBatch], span: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_packets(batches):
        routes, *columns = unpack_packets(batch["parcel"])
        yield _build_packets(routes, columns, span)


def _sum_by_key(records: np.ndarray) -> np.ndarray:
    keys, values = records.take(np.argsort(records[0]), axis=1)
    starts = np.flatnonzero(run_start_mask(keys))
    return np.stack([keys[starts], np.add.reduceat(values, starts)])


def _concat_and_clear(arrays: list[np.ndarray]) -> np.ndarray:
    """Concatenate the arrays and clear the input list to free their memory for the next step."""
    concatenated = np.concatenate(arrays, axis=1)
    arrays.clear()
    return concatenated
