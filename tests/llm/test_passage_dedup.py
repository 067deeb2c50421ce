import random
from itertools import pairwise

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text
from tradepanel.llm.passage_dedup import GEAR_TABLE, Chunker, remove_repeated_passages
from tradepanel.llm.queries import repeated_passages


def chunks(text: str) -> list[bytes]:
    data = text.encode()
    return [data[start:stop] for start, stop in pairwise(Chunker().cuts(data))]


def remove_spans(text: str, spans) -> str:
    data = bytearray(text.encode())
    for start, stop in reversed(spans):
        del data[start:stop]
    return data.decode()


@settings(deadline=None)
@given(st.text("ab é好", max_size=200), st.integers(1, 20))
def test_chunk_boundaries_are_local_maxima_of_rolling_gear_hash(text, radius):
    data, rolling_hash, hashes = text.encode(), 0, []
    for byte in data:
        rolling_hash = (2 * rolling_hash + int(GEAR_TABLE[byte])) % 2**16
        hashes.append(0 if 0x80 <= byte < 0xC0 else rolling_hash)
    local_maxima = [
        i
        for i, value in enumerate(hashes)
        if value
        > max([0, *hashes[max(i - radius, 0) : i], *hashes[i + 1 : i + radius + 1]])
    ]
    assert Chunker(radius).cuts(data).tolist() == sorted({0, *local_maxima, len(data)})


def test_insertion_changes_only_adjacent_chunks():
    text = generate_text("shift", 2000)
    assert len(set(chunks(text)) - set(chunks(f"{text[:5000]}new{text[5000:]}"))) <= 3


def test_duplicate_passages_are_kept_only_in_first_document(spark):
    rows = []
    for n in range(200):
        passage = generate_text(("passage", n), 55)
        for k in (0, 1):
            rows.append(
                (
                    3 * n + k,
                    f"{generate_text((n, k), 20 + k)} {passage} {generate_text((k, n, 0), 30)}",
                )
            )
        rows.append(
            (
                3 * n + 2,
                f"{generate_text(('clean', n), 100)} all rights reserved by the authors",
            )
        )
    result = sorted(remove_repeated_passages(documents(spark, rows)).collect())
    for row, (doc_id, text) in zip(result, rows, strict=True):
        assert (row.shared_bytes > 0, row.removed_bytes > 0) == (
            doc_id % 3 < 2,
            doc_id % 3 == 1,
        )
        assert row.text == remove_spans(text, row.removed_spans)
        assert row.removed_bytes == len(text.encode()) - len(row.text.encode())
        words_before = text.split()
        words_after = row.text.split()
        assert (words_after[:20], words_after[-29:]) == (
            words_before[:20],
            words_before[-29:],
        )
        assert set(words_after) <= set(words_before)


def test_text_without_spaces_is_split_on_character_boundaries(spark):
    passage = "".join(map(chr, random.Random(0).choices(range(0x4E00, 0x5000), k=300)))
    docs = documents(spark, [(1, passage), (2, f"前{passage}後")])
    first, second = (
        row.text for row in sorted(remove_repeated_passages(docs).collect())
    )
    assert (
        first == passage and len(second) < 80 and set(second) <= set(f"前{passage}後")
    )


def test_only_later_duplicates_change_in_edge_case_rows(spark):
    rows = [*EDGE_CASE_ROWS, (9, generate_text("within", 80) * 3, "a")]
    docs = corpora.with_conflicting_columns(documents(spark, rows))
    result = remove_repeated_passages(docs.withColumn("old", docs.text)).collect()
    changed = {(row.doc_id, row.old, row.text) for row in result if row.text != row.old}
    assert changed == {
        (None, generate_text("twice", 60), ""),
        (8, generate_text("same id", 60), ""),
    }
    assert len(result) == len(rows)
    corpora.assert_extra_columns_preserved(result)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_query_removes_long_runs_of_previously_seen_chunks(spark, data_dir):
    result = {row.doc_id: row for row in repeated_passages(spark, data_dir).collect()}
    seen_chunks = set()
    for doc in sorted(
        corpora.read_sample_rows(data_dir), key=lambda doc: doc["doc_id"]
    ):
        doc_chunks, row = chunks(doc["text"]), result.pop(doc["doc_id"])
        duplicate_mask = "".join(
            ("x" if chunk in seen_chunks else " ") * len(chunk) for chunk in doc_chunks
        )
        runs = [
            run for run in duplicate_mask.split() if len(run) >= Chunker().min_passage
        ]
        for run, (start, stop) in zip(runs, row.removed_spans, strict=True):
            assert (
                set(duplicate_mask[start:stop]) == {"x"}
                and stop - start > len(run) - 64
            )
        assert row.text == remove_spans(doc["text"], row.removed_spans)
        seen_chunks.update(doc_chunks)
    assert not result
