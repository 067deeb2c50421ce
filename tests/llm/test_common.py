from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import shingle_set, words
from tests.support import row_multiset, overridden, table
from tradepanel.llm.common import parcels
from tradepanel.llm.common.arrays import slice_batches
from tradepanel.llm.common.rows import with_prefix_sum
from tradepanel.llm.common.words import hash_shingles, split_words, hash_words

LONGS = st.integers(-(2**63), 2**63 - 1)
TEXTS = st.lists(st.none() | st.text("aAbé \t\n\x0b\x1c\x85\xa0"), min_size=1)


@settings(deadline=None)
@given(TEXTS)
def test_splits_words_on_ascii_whitespace_only(texts):
    result = split_words(pa.array(texts, pa.string()))
    vocabulary = [word.replace("A", "a") for word in result.distinct.to_pylist()]
    decoded = [
        [vocabulary[code] for code in codes]
        for codes in result.codes.to_arrow().to_pylist()
    ]
    assert decoded == list(map(words, texts))


@settings(deadline=None)
@given(TEXTS, st.integers(1, 5))
def test_shingle_hashes_preserve_intersection_sizes(texts, width):
    hashed = (
        hash_shingles(hash_words(pa.array(texts, pa.string())), width)
        .distinct()
        .to_arrow()
    )
    actual = list(map(set, hashed.to_pylist()))
    expected = [shingle_set(text, width) for text in texts]
    assert [len(a & b) for a in actual for b in actual] == [
        len(a & b) for a in expected for b in expected
    ]


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(-2, 2), LONGS, st.integers(0, 1))))
def test_packets_round_trip_records_by_route(records):
    packed = parcels.pack(*np.array(records, np.int64).reshape(-1, 3).T)
    unpacked = [
        (route, *record)
        for index, route in enumerate(packed["route"].to_pylist())
        for record in parcels.unpack_packets(
            packed["parcel"][index : index + 1]
        ).T.tolist()
    ]
    assert unpacked == sorted(records, key=lambda record: record[0])


def test_reduce_packets_combines_incrementally_without_data_loss(monkeypatch):
    monkeypatch.setattr(parcels, "_PENDING_RECORDS", 10)
    input_sizes = []

    def deduplicate(records):
        input_sizes.append(records.shape[1])
        return np.unique(records, axis=1)

    batches = [
        parcels.pack(np.zeros(8, int), np.arange(8) + step % 3) for step in range(100)
    ]
    assert parcels.reduce_packets(batches, 1, deduplicate).tolist() == [list(range(10))]
    assert max(input_sizes) < 40


def test_slice_batches_yields_each_row_once():
    texts = ["a" * 4, None, "b" * 50, "", "c" * 4, "d" * 9, "e"]
    batch = pa.record_batch({"text": texts})
    slices = [part["text"].to_pylist() for part in slice_batches([batch], limit=10)]
    assert sum(slices, []) == texts and len(slices) == 3


def test_prefix_sum_spans_range_partitions_and_resets_per_group(spark):
    rows = [(0 if n % 3 else n % 7, n, n % 5) for n in range(600)]
    with overridden(spark, no_coalescing=True):
        result = row_multiset(
            with_prefix_sum(table(spark, "g int, n int, v long", rows), "v", "g", ["n"])
        )
    expected = Counter()
    for group in range(7):
        group_rows = [row for row in rows if row[0] == group]
        totals = accumulate(value for _, _, value in group_rows)
        expected.update(
            (*row, total - row[2])
            for row, total in zip(group_rows, totals, strict=True)
        )
    assert result == expected
