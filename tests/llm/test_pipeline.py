from collections import Counter

import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_ROWS, documents, shingle_set
from tests.llm.test_packing import fills, reference_pieces
from tests.llm.test_tokens import BYTE_BPE, reference_token_ids
from tests.support import row_multiset
from tradepanel.storage.scratch import materialize


def test_each_stage_correctly_transforms_previous_stage_output(spark, tiny_dir):
    sample_rows = [
        (r["doc_id"] + 100, r["text"], r["source"])
        for r in corpora.read_sample_rows(tiny_dir)
    ]
    docs = corpora.with_conflicting_columns(
        documents(spark, sample_rows + EDGE_CASE_ROWS)
    )
    columns, stage_outputs = docs.columns, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, tiny_dir), name)
        stage_outputs.append(docs.collect())
    filtered, exact_deduped, near_deduped, mixed, packed = stage_outputs

    filtered_ids = {row.doc_id for row in filtered}
    labels = corpora.read_sample_rows(tiny_dir, "labels")
    for row in labels:
        assert (row["doc_id"] + 100 in filtered_ids) == (
            row["quality"] == 1 and row["toxic"] == 0
        )
    assert all(corpora.words(row.text) for row in filtered)

    assert sorted(row.text for row in exact_deduped) == sorted(
        {row.text for row in filtered}
    )
    sets = [shingle_set(row.text, 5) for row in exact_deduped]
    component_ids, num_components = corpora.components(
        [row.doc_id for row in exact_deduped], sets, 0.8
    )
    assert {row.doc_id for row in near_deduped} == set(component_ids)
    assert len(near_deduped) == num_components < len(exact_deduped) < len(filtered)

    assert set(mixed) < set(near_deduped) and max(Counter(mixed).values()) == 3
    pieces = (
        reference_pieces(row.doc_id, reference_token_ids(BYTE_BPE, row.text, 2), 1024)
        for row in mixed
    )
    assert row_multiset((*row[:4], row.ids_crc32) for row in packed) == row_multiset(
        sum(pieces, [])
    )
    fills(((row.sequence_id, row.offset, row.length) for row in packed), 1024)


def test_empty_tables_produce_no_sequences(spark, tiny_dir, tmp_path):
    for name in ("documents", "labels"):
        schema = pq.read_schema(f"{tiny_dir}/{name}.parquet")
        pq.write_table(schema.empty_table(), tmp_path / f"{name}.parquet")
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert "sequence_id" in result.columns and result.count() == 0
