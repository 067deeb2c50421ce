"""Pack documents into fixed-length sequences using the minimum bin slack heuristic.

Each sequence starts with the longest remaining piece and is filled with the combination of other
pieces that minimises unused capacity (Gupta and Ho, 1999; Fleszar and Hindi, 2002). That
combination is found by solving subset-sum over the available lengths, using an integer as a bitset
of reachable sums.

Token ``ids`` are stored as binary: little-endian unsigned 32-bit integers, as read by a trainer.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradepanel.llm.common.arrays import (
    Ragged,
    binary_array,
    slice_batches,
    lengths_to_offsets,
)
from tradepanel.llm.common.rows import (
    select_id_and_text,
    materialize_with_row_ids,
    unnest_columns,
    nest_columns,
)
from tradepanel.llm.common.shared import share
from tradepanel.llm.tokens.encoder import Encoder
from tradepanel.operators.joins import prevent_broadcast
from tradepanel.session import get_task_count

_ID_BYTES = 4
_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


def split_into_pieces(docs: DataFrame, encoder: Encoder, capacity: int) -> DataFrame:
    """Tokenize documents into pieces with a ``piece`` index, ``start``, ``length`` and ``ids``.

    Only documents longer than ``capacity`` are split; every piece but the first is full-length. A
    null or empty text yields one piece containing only the end token. Every row is encoded, even if
    its id is null or duplicated. Other input columns are dropped.
    """
    _require_positive(capacity)
    shared_encoder = share(docs.sparkSession, encoder)

    def encode_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            token_ids = shared_encoder.value.encode(batch["text"])
            piece_counts = -(-token_ids.lengths // capacity)
            lengths = Ragged(np.full(piece_counts.sum(), capacity), piece_counts)
            lengths.values[lengths.offsets()[:-1]] = (
                token_ids.lengths - (piece_counts - 1) * capacity
            )
            doc_indices = lengths.owners()
            offsets = lengths_to_offsets(lengths.values)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "piece": lengths.positions().astype(np.int32),
                    "start": offsets[:-1] - token_ids.offsets()[doc_indices],
                    "length": lengths.values,
                    "ids": binary_array(
                        token_ids.values.astype("<u4"), offsets * _ID_BYTES
                    ),
                }
            )

    return select_id_and_text(docs).mapInArrow(encode_and_split, _PIECE_SCHEMA)


def pack_pieces(pieces: DataFrame, capacity: int, pool_size: int = 32_768) -> DataFrame:
    """Assign each piece a ``sequence_id`` and a token ``offset`` within that sequence.

    A full-length piece forms its own sequence. Shorter pieces are hash-partitioned into pools of
    about ``pool_size`` rows, which have similar length distributions and are packed independently.
    Both columns are null when ``length`` is null, below 1 or above ``capacity``.
    """
    _require_positive(capacity, pool_size)
    indexed_df = materialize_with_row_ids(
        nest_columns(pieces, length=F.col("length").cast("long")), "pieces"
    )
    is_short = F.coalesce(F.col("length").between(1, capacity - 1), F.lit(False))
    short_df = indexed_df.where(is_short)
    n_pools = short_df.count() // pool_size + 1

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by("row_id")
        first_items, offsets = pack_minimum_slack(pool["length"].to_numpy(), capacity)
        row_ids = pool["row_id"]
        return pa.table(
            {
                "row_id": row_ids,
                "sequence_id": row_ids.take(first_items),
                "offset": offsets,
            }
        )

    pool_id = F.pmod(F.xxhash64("row_id"), F.lit(n_pools)).alias("pool")
    # Pools are small but CPU-intensive, so set the partition count to stop AQE coalescing them.
    n_partitions = get_task_count(indexed_df.sparkSession)
    pooled_df = short_df.select(pool_id, "row_id", "length").repartition(
        n_partitions, "pool"
    )
    assignments = pooled_df.groupBy("pool").applyInArrow(
        pack_pool, "row_id long, sequence_id long, offset long"
    )
    is_full = F.col("length") == capacity
    full_piece_columns = {
        "sequence_id": F.when(is_full, F.col("row_id")),
        "offset": F.when(is_full, 0),
    }
    packed_df = prevent_broadcast(short_df).join(assignments, "row_id")
    packed_df = packed_df.unionByName(
        indexed_df.where(~is_short).withColumns(full_piece_columns)
    )
    return unnest_columns(packed_df, "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``length``, ``ids``, ``doc_ids`` and ``offsets``."""
    members = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "members"
    )
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), members
    )
    return sequences.select(
        "sequence_id",
        "length",
        F.aggregate(
            "members.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.col("members.doc_id").alias("doc_ids"),
        F.col("members.offset").alias("offsets"),
    )


def pack_minimum_slack(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each item, the index of the first item in its bin and its offset in that bin."""
    items_by_length: dict[int, list[int]] = {}
    for item, length in enumerate(lengths.tolist()):
        items_by_length.setdefault(length, []).append(item)
    length_counts = Counter(lengths.tolist())
    available_lengths = sorted(items_by_length)
    first_items, offsets = np.empty((2, len(lengths)), np.int64)

    while available_lengths:
        longest = available_lengths[-1]
        length_counts[longest] -= 1
        pattern = [
            longest,
            *solve_subset_sum(available_lengths, length_counts, capacity - longest),
        ]
        length_counts[longest] += 1
        # Removing items cannot produce a better fit, so reuse the pattern as many times as possible.
        pattern_counts = Counter(pattern)
        repeats = min(
            length_counts[length] // count for length, count in pattern_counts.items()
        )
        for _ in range(repeats):
            first_item = items_by_length[longest][-1]
            offset = 0
            for length in pattern:
                item = items_by_length[length].pop()
                first_items[item], offsets[item], offset = (
                    first_item,
                    offset,
                    offset + length,
                )
        for length, count in pattern_counts.items():
            length_counts[length] -= count * repeats
            if not length_counts[length]:
                available_lengths.remove(length)
    return first_items, offsets


def solve_subset_sum(
    available_lengths: list[int], length_counts: Counter, capacity: int
) -> list[int]:
    """Return the combination of lengths with the largest sum not exceeding ``capacity``.

    ``available_lengths`` must be sorted in ascending order. Longer lengths are tried first and the
    search stops at an exact fit, which leaves shorter items for later bins.
    """
    capacity_mask = (2 << capacity) - 1
    reachable = 1
    history = []
    for length in reversed(
        available_lengths[: bisect_right(available_lengths, capacity)]
    ):
        for _ in range(min(length_counts[length], capacity // length)):
            history.append((length, reachable))
            reachable |= reachable << length & capacity_mask
        if reachable >> capacity:
            break

    total, selected = reachable.bit_length() - 1, []
    for length, prev_reachable in reversed(history):
        if not prev_reachable >> total & 1:
            selected.append(length)
            total -= length
    return selected


def _require_positive(*sizes: int) -> None:
    if min(sizes) < 1:
        raise ValueError("the capacity and the pool size must be at least 1")
