import zlib
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer, normalizers

from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text
from tests.support import row_multiset, overridden
from tradepanel.llm.queries import stored_tokens
from tradepanel.llm.tokens.encoder import Encoder, resolve_tokenizer_path
from tradepanel.llm.tokens.store import StorageLayout, TokenStore

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"
# Fragments chosen to expose incorrect split boundaries.
TEXT_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0 .,!?'<|1aSéΣİß好̸́",
    "the",
    " of",
    "'s",
    "<|endoftext|>",
]


@cache
def encoder(name: str, end_id: int = 1) -> Encoder:
    return Encoder(resolve_tokenizer_path(name), end_id)


@cache
def library(name: str) -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(name))


def reference_token_ids(name: str, text: str | None, end_id: int = 1) -> list[int]:
    return [*library(name).encode(text or "", add_special_tokens=False).ids, end_id]


def checksum(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4"))


def encode_texts(text_encoder: Encoder, texts: list) -> list[list[int]]:
    return text_encoder.encode(pa.array(texts, pa.string())).to_arrow().to_pylist()


@pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE])
@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.none() | st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join),
        min_size=1,
    )
)
def test_fragment_encoding_matches_whole_text_encoding(name, texts):
    assert encoder(name).cuts_texts
    assert encode_texts(encoder(name), texts) == [
        reference_token_ids(name, text) for text in texts
    ]


def test_small_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr("tradepanel.llm.tokens.encoder._CACHE_SLOTS", 16)
    monkeypatch.setattr("tradepanel.llm.tokens.encoder._CACHE_IDS", 300)
    small_cache_encoder = Encoder(resolve_tokenizer_path(BYTE_BPE), 1)
    for text in (generate_text(n % 7, 5 * n) for n in range(30)):
        assert encode_texts(small_cache_encoder, [text]) == [
            reference_token_ids(BYTE_BPE, text)
        ]


def test_context_dependent_tokenizer_disables_text_splitting(tmp_path):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_BPE))
    tokenizer.normalizer = normalizers.Prepend("x")
    tokenizer.save(f"{tmp_path}/other.json")
    text_encoder = Encoder(f"{tmp_path}/other.json", 1)
    assert not text_encoder.cuts_texts
    assert encode_texts(text_encoder, [" one", "a b"]) == [
        [*tokenizer.encode(t).ids, 1] for t in (" one", "a b")
    ]


def test_special_tokens_can_be_encoded_as_plain_text():
    plain_text_encoder = Encoder(
        resolve_tokenizer_path(BYTE_BPE), 1, special_as_text=True
    )
    assert encode_texts(encoder(BYTE_BPE), ["<|endoftext|>"]) == [[50256, 1]]
    assert 50256 not in encode_texts(plain_text_encoder, ["<|endoftext|>"])[0]


def test_edge_case_rows_round_trip_in_id_order(spark, tmp_path):
    docs = corpora.with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    with overridden(spark, no_coalescing=True):
        store = TokenStore.write(docs, encoder(WORD_BPE), tmp_path)
    rows = store.documents().orderBy("start").collect()
    expected = [
        (doc_id, *reference_token_ids(WORD_BPE, text))
        for doc_id, text, _ in EDGE_CASE_ROWS
    ]
    assert row_multiset((row.doc_id, *row.tokens) for row in rows) == row_multiset(
        expected
    )
    assert [row.doc_id for row in rows] == [
        *sorted(row.doc_id for row in rows[:-3]),
        *[None] * 3,
    ]
    assert [row.start for row in rows] == [
        0,
        *accumulate(len(row.tokens) for row in rows[:-1]),
    ]


@pytest.mark.parametrize(
    ("encoding", "stored_as"),
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_files_match_storage_layout_and_support_partial_reads(
    spark, tmp_path, capsys, encoding, stored_as
):
    docs = documents(spark, [(n, generate_text(n, 100)) for n in range(2000)])
    layout = StorageLayout(encoding, row_group_bytes=16_000, page_bytes=2000)
    with overridden(spark, no_coalescing=True):
        store = TokenStore.write(docs, encoder(BYTE_BPE), tmp_path, layout)
    files = sorted(tmp_path.glob("documents/*.parquet"))
    assert [n for f in files for n in pq.read_table(f)["doc_id"].to_pylist()] == list(
        range(2000)
    )
    for metadata in map(pq.read_metadata, files):
        id_column, *_, token_column = map(
            metadata.row_group(0).column, range(metadata.num_columns)
        )
        assert metadata.num_row_groups > 1 and stored_as in token_column.encodings
        assert id_column.has_column_index and token_column.has_offset_index

    lengths = store.lengths().collect()
    for start, stop in [(0, 1), (1000, 1000), (50_000, 200_000), (10**9, 10**10)]:
        expected = [
            row for row in lengths if max(row.start, start) < min(sum(row[1:]), stop)
        ]
        assert row_multiset(store.between(start, stop).drop("tokens")) == row_multiset(
            expected
        )
    doc = store.documents().where("doc_id = 777").first()
    assert doc.tokens == reference_token_ids(BYTE_BPE, generate_text(777, 100))
    store.lengths().where("doc_id = 777").explain("formatted")
    plan = capsys.readouterr().out
    assert "EqualTo(doc_id,777)" in plan and "tokens:array" not in plan


def test_store_allows_empty_input_but_rejects_overwrite_and_uncommitted_read(
    spark, tmp_path
):
    with pytest.raises((FileNotFoundError, AnalysisException)):
        TokenStore(spark, tmp_path).documents()
    store = TokenStore.write(documents(spark, []), encoder(WORD_BPE), tmp_path)
    assert store.documents().count() == store.between(0, 9).count() == 0
    with pytest.raises(AnalysisException, match="already exists"):
        TokenStore.write(documents(spark, [(1, "a")]), encoder(WORD_BPE), tmp_path)


def test_stored_tokens_query_matches_reference_tokenizer(spark, tiny_dir):
    expected, start = [], 0
    for row in sorted(
        corpora.read_sample_rows(tiny_dir), key=lambda row: row["doc_id"]
    ):
        ids = reference_token_ids(WORD_BPE, row["text"])
        expected.append((row["doc_id"], start, len(ids), checksum(ids)))
        start += len(ids)
    assert row_multiset(stored_tokens(spark, tiny_dir)) == row_multiset(expected)
