from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_ROWS, documents
from tests.llm.test_tokens import BYTE_BPE, checksum, encoder, reference_token_ids
from tests.support import row_multiset
from tradepanel.llm.queries import packed_pieces
from tradepanel.llm.tokens.packing import (
    assemble_sequences,
    split_into_pieces,
    solve_subset_sum,
    pack_minimum_slack,
    pack_pieces,
)


def fills(placements, capacity: int) -> list[int]:
    """Return each sequence's filled length, given (sequence, offset, length) placements.

    Asserts that every sequence is contiguous and within ``capacity``.
    """
    end_offsets = defaultdict(int)
    for sequence, offset, length in sorted(placements):
        assert offset == end_offsets[sequence] and offset + length <= capacity
        end_offsets[sequence] += length
    return list(end_offsets.values())


def reference_pieces(doc_id, token_ids: list[int], capacity: int) -> list[tuple]:
    stops = range(len(token_ids), 0, -capacity)[::-1]
    spans = [(max(stop - capacity, 0), stop) for stop in stops]
    return [
        (doc_id, n, a, b - a, checksum(token_ids[a:b]))
        for n, (a, b) in enumerate(spans)
    ]


@settings(deadline=None)
@given(st.lists(st.integers(1, 30), max_size=9), st.integers(0, 60))
def test_subset_sum_is_optimal(lengths, capacity):
    selected = solve_subset_sum(sorted(set(lengths)), Counter(lengths), capacity)
    sums = (
        sum(subset)
        for n in range(len(lengths) + 1)
        for subset in combinations(lengths, n)
    )
    assert Counter(selected) <= Counter(lengths)
    assert sum(selected) == max(total for total in sums if total <= capacity)


@settings(deadline=None)
@given(st.lists(st.integers(1, 20)))
def test_no_two_bins_can_be_merged(lengths):
    bin_ids, offsets = pack_minimum_slack(np.array(lengths, int), 20)
    bin_loads = sorted(fills(zip(bin_ids, offsets, lengths, strict=True), 20))
    assert len(bin_loads) < 2 or bin_loads[0] + bin_loads[1] > 20


def test_minimum_slack_fills_bins_where_first_fit_decreasing_does_not():
    lengths = [5, 5, 4, 4, 3, 3, 3, 3, 3, 3, 4, 4]
    bin_ids, offsets = pack_minimum_slack(np.array(lengths), 11)
    assert fills(zip(bin_ids, offsets, lengths, strict=True), 11) == [11] * 4


def test_edge_case_rows_round_trip_through_sequences(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *((100 + n, " a" * n, "web") for n in (62, 63, 64, 127, *range(40))),
    ]
    docs = corpora.with_conflicting_columns(documents(spark, rows))
    pieces = split_into_pieces(docs, encoder(BYTE_BPE), 64)
    packed = pack_pieces(pieces, 64, pool_size=16)
    placements = packed.drop("ids").collect()
    sequences = {row.sequence_id: row for row in assemble_sequences(packed).collect()}
    actual = []
    for row in placements:
        sequence = sequences[row.sequence_id]
        assert sequence.doc_ids[sequence.offsets.index(row.offset)] == row.doc_id
        token_ids = np.frombuffer(sequence.ids, "<u4")[row.offset :][: row.length]
        actual.append((*row[:4], checksum(token_ids)))
    expected = [
        p
        for n, text, _ in rows
        for p in reference_pieces(n, reference_token_ids(BYTE_BPE, text), 64)
    ]
    assert row_multiset(actual) == row_multiset(expected)
    sequence_lengths = fills(
        ((row.sequence_id, row.offset, row.length) for row in placements), 64
    )
    assert sorted(sequence_lengths) == sorted(row.length for row in sequences.values())


def test_null_zero_and_oversized_lengths_get_null_offset(spark):
    docs = corpora.with_conflicting_columns(
        documents(spark, [(n, "") for n in (None, 0, 3, 5, 8, 9)])
    )
    rows = pack_pieces(docs.withColumn("length", F.col("doc_id")), 8).collect()
    offsets = {row.length: row.offset for row in rows}
    assert offsets == {None: None, 0: None, 3: 5, 5: 0, 8: 0, 9: None}
    corpora.assert_extra_columns_preserved(rows, replaced="length offset")


def test_empty_input_returns_no_rows_and_invalid_capacity_raises(spark):
    pieces = split_into_pieces(documents(spark, []), encoder(BYTE_BPE), 8)
    assert assemble_sequences(pack_pieces(pieces, 8)).collect() == []
    with pytest.raises(ValueError):
        pack_pieces(pieces, 0)


def test_query_packs_all_tokens_with_near_optimal_utilization(spark, data_dir):
    rows = packed_pieces(spark, data_dir).collect()
    token_ids = {
        d["doc_id"]: reference_token_ids(BYTE_BPE, d["text"], 2)
        for d in corpora.read_sample_rows(data_dir)
    }
    expected = [
        piece
        for doc_id in token_ids
        for piece in reference_pieces(doc_id, token_ids[doc_id], 1024)
    ]
    assert row_multiset(row[:5] for row in rows) == row_multiset(expected)
    sequence_lengths = fills(
        ((row.sequence_id, row.offset, row.length) for row in rows), 1024
    )
    assert sum(sequence_lengths) > 0.99 * 1024 * len(sequence_lengths)
