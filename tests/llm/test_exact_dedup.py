import hashlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_ROWS, documents
from tests.support import assert_same_table, row_multiset, table
from tradepanel.llm.exact_dedup import (
    drop_exact_duplicates,
    find_heavy_hitter_survivors,
    mark_exact_duplicates,
    misra_gries,
)
from tradepanel.llm.queries import exact_duplicates

ROWS = [
    *EDGE_CASE_ROWS,
    *((n, "hot" if n % 3 == 0 else f"text {n // 4}", "web") for n in range(100, 400)),
    *[(399, "hot", "web"), (None, "only null ids", None)] * 30,
]


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(0, 9), min_size=1)), st.integers(1, 5))
def test_misra_gries_respects_size_and_error_bounds(chunks, num_counters):
    batches = [pa.record_batch({"digest": chunk}) for chunk in chunks]
    rows = [
        row for batch in misra_gries(batches, num_counters) for row in batch.to_pylist()
    ]
    estimates = {row["digest"]: row["count"] for row in rows}
    counts = Counter(sum(chunks, []))
    assert len(rows) <= num_counters
    for digest, count in counts.items():
        assert (
            0 <= count - estimates.get(digest, 0) <= counts.total() / (num_counters + 1)
        )


def test_finds_survivors_for_heavy_hitters_only(spark):
    digests = (
        [b"a"] * 300 + [b"b"] * 101 + [b"c"] * 100 + [b"%d" % n for n in range(499)]
    )
    rows = [(digest, n, n) for n, digest in enumerate(digests)]
    survivors = find_heavy_hitter_survivors(
        table(spark, "digest binary, doc_id long, row_id long", rows), 0.1
    )
    actual = survivors.select("digest", "winner.doc_id", "group_size")
    assert row_multiset(actual) == row_multiset([(b"a", 299, 300), (b"b", 400, 101)])


@pytest.mark.parametrize("heavy_share", [0.0001, 0.05, 1])
def test_keeps_highest_id_per_text_for_any_heavy_share(spark, heavy_share):
    ids_by_text = defaultdict(list)
    for doc_id, text, _ in ROWS:
        ids_by_text[text or ""].append(doc_id)
    survivor_ids = {
        text: max(set(ids) - {None}, default=None) for text, ids in ids_by_text.items()
    }

    docs = corpora.with_conflicting_columns(documents(spark, ROWS))
    marked = mark_exact_duplicates(docs, heavy_share=heavy_share).collect()
    assert row_multiset(row[:3] for row in marked) == row_multiset(ROWS)
    for row in marked:
        text = row.text or ""
        assert (row.keep_id, row.group_size) == (
            survivor_ids[text],
            len(ids_by_text[text]),
        )
        assert row.text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    corpora.assert_extra_columns_preserved(marked, replaced="kept")

    deduplicated = drop_exact_duplicates(docs, heavy_share).collect()
    for rows in (deduplicated, [row for row in marked if row.kept]):
        assert row_multiset(
            (row.text or "", row.doc_id) for row in rows
        ) == row_multiset(survivor_ids.items())
    corpora.assert_extra_columns_preserved(deduplicated)


def test_empty_input_returns_no_rows(spark):
    for operator in (mark_exact_duplicates, drop_exact_duplicates):
        assert operator(documents(spark, [])).count() == 0


def test_query_matches_reference_sql(spark, data_dir):
    expected = corpora.run_reference_query("exact_duplicates", data_dir)
    assert_same_table(exact_duplicates(spark, data_dir), expected)
