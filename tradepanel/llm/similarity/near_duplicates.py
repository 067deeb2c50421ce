"""Near-duplicate detection using an exact Jaccard similarity join on word shingles.

Each document is represented by its distinct ``width``-word shingles, with A-Z lowercased and each
shingle identified by a 64-bit hash. A text shorter than ``width`` words forms a single shingle.
Null or blank text has no shingles and matches nothing. Repeated rows are treated like any other
duplicates, and null IDs sort last.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradepanel.llm.common import parcels
from tradepanel.llm.common.arrays import (
    Ragged,
    slice_batches,
    run_start_mask,
    sliced_udf,
    struct_array,
)
from tradepanel.llm.common.rows import (
    select_id_and_text,
    materialize_with_row_ids,
    unnest_columns,
    nest_columns,
)
from tradepanel.llm.common.words import hash_shingles, hash_words
from tradepanel.llm.similarity.heavy_light import heavy_light_pairs
from tradepanel.llm.similarity.prefix_index import Threshold
from tradepanel.llm.similarity.set_join import SetSimilarityJoin
from tradepanel.operators.joins import prevent_broadcast
from tradepanel.storage.scratch import materialize, release

# Bytes of text per counting bucket (about a million shingles), and hash width within a bucket.
_BUCKET_BYTES, _SHORT_HASH_BITS = 8 << 20, 28


def assign_near_duplicate_groups(
    docs: DataFrame,
    width: int = 5,
    similarity: float = 0.8,
    columns: Sequence[str] | None = None,
    boundary: int | None = None,
) -> DataFrame:
    """Return each document's ``columns`` (default: all) with its near-duplicate group.

    ``n_shingles`` is the number of distinct shingles, ``component_id`` is the minimum ID in the
    connected component, and ``kept`` flags one row with that ID. ``boundary`` overrides the cutoff
    between light and heavy sets.
    """
    join = _build_shingle_join(docs, width, similarity, columns, boundary)
    return unnest_columns(join.groups(), "n_shingles", "component_id", "kept")


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Deduplicate documents, keeping the row with the minimum ID in each near-duplicate group."""
    return unnest_columns(
        _build_shingle_join(docs, width, similarity, None, None).groups().where("kept")
    )


def find_near_duplicate_pairs(
    docs: DataFrame,
    width: int = 5,
    similarity: float = 0.8,
    boundary: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of classes and the mapping from documents to classes.

    Pairs are (``class_a``, ``class_b``, ``similarity``); the mapping is (``doc_id``, ``class_id``).
    A class contains the documents with identical shingle sets and is identified by their minimum
    ID. A large near-duplicate group produces a very large number of pairs;
    :func:`assign_near_duplicate_groups` finds the group without enumerating them.
    """
    pairs, members = _build_shingle_join(
        docs, width, similarity, ["doc_id"], boundary
    ).pairs()
    return pairs, unnest_columns(members, "class_id")


def _build_shingle_join(
    docs: DataFrame,
    width: int,
    similarity: float,
    columns: Sequence[str] | None,
    boundary: int | None,
) -> SetSimilarityJoin:
    """Build the similarity join, leaving empty the sets with too few shared shingles to match."""
    if width < 1:
        raise ValueError("a shingle needs at least one word")
    threshold = Threshold.of(similarity)

    def build_pruned_sets(texts: pa.Array, num_unshared: pa.Array) -> pa.Array:
        sets = _build_shingle_sets(texts, width)
        can_match = threshold.is_met(
            sets.lengths - num_unshared.fill_null(0).to_numpy(), sets.lengths
        )
        elements = sets.where(np.repeat(can_match, sets.lengths))
        return struct_array(n_shingles=sets.lengths, elements=elements.to_arrow())

    counts = _count_unshared_shingles(select_id_and_text(docs), width)
    rows = nest_columns(docs, doc_id=F.col("doc_id").cast("long")).join(
        prevent_broadcast(counts), "doc_id", "left"
    )
    shingle_udf = sliced_udf(build_pruned_sets, "n_shingles long, elements array<long>")
    passthrough_cols = (
        F.col("row").getField(name).alias(name) for name in columns or docs.columns
    )
    rows = rows.withColumn("set", shingle_udf("row.text", "unshared"))
    rows = materialize_with_row_ids(
        rows.select(F.struct(*passthrough_cols).alias("row"), "doc_id", "set.*"), "rows"
    )
    release(counts)
    return SetSimilarityJoin(
        rows, threshold, partial(heavy_light_pairs, boundary=boundary)
    )


def _build_shingle_sets(texts: pa.Array, width: int) -> Ragged:
    return hash_shingles(hash_words(texts), width).distinct()


def _count_unshared_shingles(docs: DataFrame, width: int) -> DataFrame:
    """Compute a lower bound on the ``unshared`` shingle count of each ``doc_id`` that occurs once.

    Most documents have too many unshared shingles to match any other and can be pruned. Truncated
    hashes keep the cost to a few bytes per shingle. A collision can only make a shingle appear
    shared, which does not affect correctness.
    """
    num_buckets = (
        docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ) // _BUCKET_BYTES + 1
    router = parcels.PacketRouter(num_buckets)

    def partition_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            sets = _build_shingle_sets(batch["text"], width)
            ids = batch["doc_id"]
            owner_ids = np.repeat(ids.fill_null(0).to_numpy(), sets.lengths)
            has_id = np.repeat(
                ids.is_valid().to_numpy(zero_copy_only=False), sets.lengths
            )
            hashes = sets.values % (num_buckets << _SHORT_HASH_BITS)
            records = _reduce_hash_owners(np.stack([hashes, owner_ids, has_id]))
            yield router.send(records[0] >> _SHORT_HASH_BITS, *records)

    def count_unshared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, owner_ids, is_unshared = parcels.reduce_packets(
            batches, 3, _reduce_hash_owners
        )
        owner_ids = owner_ids[is_unshared > 0]
        yield router.send_sums(owner_ids, np.ones_like(owner_ids))

    shuffled = router.deliver(
        docs.mapInArrow(partition_shingles, parcels.PACKET_SCHEMA)
    )
    partial_counts = shuffled.groupBy("route").applyInArrow(
        count_unshared, parcels.PACKET_SCHEMA
    )
    duplicate_ids = docs.groupBy("doc_id").count().where(F.col("count") > 1)
    counts = router.totals(partial_counts, "doc_id", "unshared")
    return materialize(counts.join(duplicate_ids, "doc_id", "left_anti"), "unshared")


def _reduce_hash_owners(records: np.ndarray) -> np.ndarray:
    """Deduplicate (hash, owner ID, is_unshared) records by hash, marking repeats as shared."""
    order = np.argsort(records[0])
    run_starts = np.flatnonzero(run_start_mask(records[0][order]))
    distinct = records.take(order[run_starts], axis=1)
    distinct[2] &= np.diff(run_starts, append=len(order)) == 1
    return distinct
