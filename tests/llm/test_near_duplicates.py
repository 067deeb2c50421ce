import random

import pytest
from pyspark.sql import functions as F

from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    generate_text,
    shingle_set,
)
from tests.support import assert_same_table, row_multiset, table
from tradepanel.llm.queries import near_duplicate_components
from tradepanel.llm.similarity import near_duplicates
from tradepanel.llm.similarity.heavy_light import (
    find_optimal_boundary,
    heavy_light_pairs,
)
from tradepanel.llm.similarity.near_duplicates import (
    drop_near_duplicates,
    assign_near_duplicate_groups,
    find_near_duplicate_pairs,
)


def generate_overlapping_texts() -> list[str]:
    """Generate chains and dense clusters of texts whose similarities straddle any threshold."""
    rng = random.Random(7)
    texts = [" ".join(rng.choices("abcde", k=rng.randint(1, 9))) for _ in range(120)]
    for cluster in range(12):
        texts.append(generate_text(cluster, rng.choice([12, 40, 150])))
        for step in range(8):
            parent = rng.choice(texts[-step - 1 :])
            texts.append(
                rng.choice(
                    [
                        replace_random_words(parent, (cluster, step), 1),
                        parent.partition(" ")[2],
                    ]
                )
            )
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("similarity", "boundary"),
    [(0.5, 0), (0.5, 4), (0.5, 1000), (0.85, None), (0.85, 1000)],
)
def test_pairs_match_brute_force_for_any_boundary(
    spark, monkeypatch, similarity, boundary
):
    monkeypatch.setattr("tradepanel.llm.similarity.prefix_index.LANE_ENTRIES", 4)
    texts = generate_overlapping_texts()
    sets = [shingle_set(text, 2) for text in texts]
    docs = documents(spark, enumerate(texts))
    pairs, members = find_near_duplicate_pairs(docs, 2, similarity, boundary)
    class_ids = [sets.index(shingles) for shingles in sets]
    assert row_multiset(members) == row_multiset(enumerate(class_ids))
    edges = corpora.brute_force_similar_pairs(sets, similarity).items()
    assert row_multiset(pairs) == row_multiset(
        (i, j, s) for (i, j), s in edges if (class_ids[i], class_ids[j]) == (i, j)
    )


@pytest.mark.parametrize(("width", "similarity"), [(2, 0.7), (4, 0.85)])
def test_groups_match_brute_force_components(spark, monkeypatch, width, similarity):
    monkeypatch.setattr(near_duplicates, "_BUCKET_BYTES", 100_000)
    monkeypatch.setattr("tradepanel.llm.common.parcels._FAN_OUT", 4)
    rows = [
        *EDGE_CASE_ROWS,
        *((n, text, "web") for n, text in enumerate(generate_overlapping_texts(), 100)),
    ]
    docs = corpora.with_conflicting_columns(documents(spark, rows))
    result = assign_near_duplicate_groups(docs, width, similarity).collect()
    ids = [row[0] for row in rows]
    sets = [shingle_set(row[1], width) for row in rows]
    component_ids, num_components = corpora.components(ids, sets, similarity)
    actual = row_multiset(
        (row.doc_id, row.n_shingles, row.component_id) for row in result
    )
    assert actual == row_multiset(zip(ids, map(len, sets), component_ids, strict=True))
    survivors = [row for row in result if row.kept]
    assert len(survivors) == num_components and all(
        row.doc_id == row.component_id for row in survivors
    )
    corpora.assert_extra_columns_preserved(result, replaced="kept")


def test_threshold_is_inclusive_and_one_row_per_group_is_kept(spark):
    tokens = [f"w{n}" for n in range(24)]
    texts = [tokens, tokens[:20], tokens[5:], tokens]
    docs = documents(spark, [(n, " ".join(text)) for n, text in enumerate(texts)])
    assert row_multiset(drop_near_duplicates(docs)) == row_multiset(
        docs.where(F.col("doc_id").isin(0, 2))
    )


def test_large_near_duplicate_group_avoids_all_pairs_comparison(spark, monkeypatch):
    candidate_counts = []

    def spy_heavy_light_pairs(*args, **kwargs):
        pairs = heavy_light_pairs(*args, **kwargs)
        candidate_counts.append(pairs.count())
        return pairs

    monkeypatch.setattr(near_duplicates, "heavy_light_pairs", spy_heavy_light_pairs)
    base_text = generate_text("base", 200)
    texts = [replace_random_words(base_text, n, 1) for n in range(1500)] + [
        base_text
    ] * 500
    result = assign_near_duplicate_groups(documents(spark, enumerate(texts)))
    assert row_multiset(result.select("component_id")) == row_multiset(
        [(0,)] * len(texts)
    )
    assert sum(candidate_counts) < len(texts)


def test_optimal_boundary_minimizes_cost(spark):
    def find_boundary(*rows):
        return find_optimal_boundary(table(spark, "load long, scan_cost long", rows))

    assert find_boundary((3, 5), (40, 80)) == 0
    assert find_boundary((2, 1), (3, 5000), (40, 80), (None, 10**6)) == 3
    assert find_boundary((3, 5), (40, 10**6), (5000, 10**12)) == 40


def test_empty_input_returns_no_rows_and_invalid_parameters_raise(spark):
    empty_docs = documents(spark, [])
    assert assign_near_duplicate_groups(empty_docs).count() == 0
    for width, similarity in [(0, 0.8), (5, 0), (5, 1.1)]:
        with pytest.raises(ValueError):
            assign_near_duplicate_groups(empty_docs, width, similarity)


def test_query_matches_reference_sql(spark, data_dir):
    expected = corpora.run_reference_query("near_duplicate_components", data_dir)
    assert_same_table(near_duplicate_components(spark, data_dir), expected)
