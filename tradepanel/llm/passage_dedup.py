"""Deduplicate passages across documents using content-defined chunking.

A rolling gear hash is computed over each text's UTF-8 bytes, and a chunk starts at every strict
local maximum. Boundaries depend only on nearby bytes, so a passage is chunked the same way at any
offset, and an insertion affects only the adjacent chunks. Chunks are compared by a 128-bit digest,
and each is owned by the document with the lowest id that contains it.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradepanel.llm.common.arrays import binary_array, slice_batches, sliced_udf
from tradepanel.llm.common.rows import unnest_columns, nest_columns
from tradepanel.operators.joins import prevent_broadcast
from tradepanel.storage.scratch import materialize, release

# A pseudorandom 16-bit value per byte. The hash shifts once per byte, giving a 16-byte window.
GEAR_TABLE = np.array(
    [xxhash.xxh32_intdigest(bytes([byte])) >> 16 for byte in range(256)], np.uint16
)

_DIGEST_BYTES = 16
_MAX_DOC_ID = 2**63 - 1
_CHUNK_SCHEMA = "doc_id long, text_hash long, digest binary, start int, stop int"
_REMOVAL_SCHEMA = (
    "text string, shared_bytes long, removed_bytes long, "
    "removed_spans array<struct<start: int, stop: int>>"
)
_REMOVAL_ARROW_TYPE = pa.struct(
    {
        "text": pa.string(),
        "shared_bytes": pa.int64(),
        "removed_bytes": pa.int64(),
        "removed_spans": pa.list_(pa.struct({"start": pa.int32(), "stop": pa.int32()})),
    }
)


@dataclass(frozen=True)
class Chunker:
    """Splits text at gear hash maxima within ``radius`` bytes, into chunks of about twice that size.

    Short phrases repeat by chance, so a run of duplicate chunks counts as a passage only if it spans
    at least ``min_passage`` bytes. Chunks straddling either end differ and are retained. With the
    defaults, a 35-word duplicate is detected about half the time, and a 50-word one nearly always.
    """

    radius: int = 16
    min_passage: int = 128

    def __post_init__(self) -> None:
        if self.radius < 1:
            raise ValueError("the radius must be at least one byte")

    def cuts(self, text: bytes) -> np.ndarray:
        """Return the chunk start offsets and the text length. Never splits a UTF-8 character."""
        data = np.frombuffer(text, np.uint8)
        # Doubling the window four times is equivalent to the rolling update hash = 2 * hash + gear.
        hashes = GEAR_TABLE.take(data)
        for window in (1, 2, 4, 8):
            hashes[window:] += hashes[:-window] << window
        hashes *= data & 0xC0 != 0x80

        padding = np.zeros(self.radius, np.uint16)
        window_max = np.concatenate([padding, hashes, padding])
        window = 1
        while window < self.radius:
            step = min(window, self.radius - window)
            window_max = np.maximum(window_max[:-step], window_max[step:])
            window = window + step
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = (
            hashes > np.maximum(window_max[: len(data)], window_max[self.radius + 1 :])
        )[1:]
        return np.flatnonzero(is_boundary)

    def passages(self, starts: np.ndarray, stops: np.ndarray) -> list[tuple[int, int]]:
        """Merge sorted, adjacent chunks and return the spans of at least ``min_passage`` bytes."""
        if not len(starts):
            return []
        breaks = np.flatnonzero(starts[1:] != stops[:-1])
        runs = zip(
            starts[[0, *breaks + 1]].tolist(),
            stops[[*breaks, -1]].tolist(),
            strict=True,
        )
        return [
            (start, stop) for start, stop in runs if stop - start >= self.min_passage
        ]

    def whole_words(self, text: bytes, start: int, stop: int) -> tuple[int, int]:
        """Trim partial words from both ends of a span, if a word boundary is nearby."""

        def is_word_boundary(offset: int) -> bool:
            return offset in (0, len(text)) or text[offset - 1 : offset].isspace()

        search_limit = min(2 * self.radius, (stop - start) // 2)
        return (
            next(filter(is_word_boundary, range(start, start + search_limit)), start),
            next(filter(is_word_boundary, range(stop, stop - search_limit, -1)), stop),
        )


def remove_repeated_passages(
    docs: DataFrame, chunker: Chunker = Chunker()
) -> DataFrame:
    """Remove from each row's ``text`` the passages that also occur in a document with a lower id.

    ``removed_spans`` holds their byte ranges in the original text and ``removed_bytes`` their total
    length. ``shared_bytes`` also counts duplicate passages retained here as the first occurrence.
    Null and empty texts are unchanged. Rows with the same id are treated as one document, as are
    all rows with a null id, which sort last. Duplicates within a single document are retained.
    """
    join_keys = ["doc_id", "text_hash"]
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_DOC_ID))
    rows = nest_columns(docs, doc_id=doc_id, text_hash=F.xxhash64("text"))
    texts = rows.select(
        *join_keys, F.col("row.text").cast("binary").alias("text")
    ).dropna()
    chunks = texts.mapInArrow(
        lambda batches: _chunk_batches(batches, chunker), _CHUNK_SCHEMA
    )

    # Recomputing the chunks is cheaper than materializing them, as they are larger than the texts.
    owners = chunks.groupBy("digest").agg(
        F.min("doc_id").alias("owner"), F.max("doc_id").alias("last")
    )
    owners = materialize(
        owners.where(F.col("owner") < F.col("last")).drop("last"), "owners"
    )
    chunk_span = F.struct(
        "start", "stop", (F.col("doc_id") != F.col("owner")).alias("is_copy")
    )
    chunks_by_text = chunks.join(prevent_broadcast(owners), "digest").groupBy(
        *join_keys
    )
    duplicates = materialize(
        chunks_by_text.agg(F.collect_set(chunk_span).alias("repeats")), "repeats"
    )
    release(owners)

    remove_udf = sliced_udf(
        lambda texts, duplicates: _remove_passages(texts, duplicates, chunker),
        _REMOVAL_SCHEMA,
    )
    rows = rows.join(prevent_broadcast(duplicates), join_keys, "left")
    rows = rows.withColumn(
        "cut", remove_udf(F.col("row.text").cast("binary"), "repeats")
    )
    return unnest_columns(rows.select("row", "cut.*"), *_REMOVAL_ARROW_TYPE.names)


def _chunk_batches(
    batches: Iterator[pa.RecordBatch], chunker: Chunker
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        texts = batch["text"].to_pylist()
        boundaries = [chunker.cuts(text) for text in texts]
        digests = b"".join(
            xxhash.xxh3_128_digest(text[start:stop])
            for text, offsets in zip(texts, boundaries, strict=True)
            for start, stop in pairwise(offsets.tolist())
        )
        chunk_counts = [len(offsets) - 1 for offsets in boundaries]
        yield pa.record_batch(
            {
                "doc_id": np.repeat(batch["doc_id"].to_numpy(), chunk_counts),
                "text_hash": np.repeat(batch["text_hash"].to_numpy(), chunk_counts),
                "digest": binary_array(
                    digests, np.arange(0, len(digests) + 1, _DIGEST_BYTES)
                ),
                "start": np.concatenate(
                    [offsets[:-1] for offsets in boundaries], dtype=np.int32
                ),
                "stop": np.concatenate(
                    [offsets[1:] for offsets in boundaries], dtype=np.int32
                ),
            }
        )


def _remove_passages(
    texts: pa.Array, duplicates: pa.ListArray, chunker: Chunker
) -> pa.Array:
    results = []
    for text, chunk_spans in zip(texts.to_pylist(), duplicates, strict=True):
        shared_spans, removed_spans = [], []
        if chunk_spans.is_valid:
            fields = chunk_spans.values.sort(by="start").flatten()
            starts, stops, is_copy = (
                field.to_numpy(zero_copy_only=False) for field in fields
            )
            shared_spans = chunker.passages(starts, stops)
            copied_spans = chunker.passages(starts[is_copy], stops[is_copy])
            removed_spans = [chunker.whole_words(text, *span) for span in copied_spans]
            span_pairs = pairwise([(0, 0), *removed_spans, (len(text), len(text))])
            text = b"".join(text[start:stop] for (_, start), (stop, _) in span_pairs)
        deduped_text = None if text is None else text.decode(errors="replace")
        results.append(
            (
                deduped_text,
                _total_length(shared_spans),
                _total_length(removed_spans),
                removed_spans,
            )
        )
    return pa.array(results, _REMOVAL_ARROW_TYPE)


def _total_length(spans: list[tuple[int, int]]) -> int:
    return sum(stop - start for start, stop in spans)
