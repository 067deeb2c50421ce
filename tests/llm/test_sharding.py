import re
import zlib
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_ROWS, documents
from tests.support import row_multiset, overridden
from tradepanel.llm.queries import document_shards
from tradepanel.llm.sharding import Shard, ShardTree, assign_shards

NUM_KEYS = 40_000
TREE = ShardTree.uniform(2, 2, 2)


def moves(spark, before: ShardTree, after: ShardTree) -> Counter:
    """Return the fraction of all keys reassigned for each (old shard, new shard) pair."""
    assignments = spark.range(NUM_KEYS).select(
        *(tree.shard_of(F.col("id")) for tree in (before, after))
    )
    return Counter(
        {
            pair: n / NUM_KEYS
            for pair, n in row_multiset(assignments).items()
            if pair[0] != pair[1]
        }
    )


def assert_contiguous_slots(rows) -> None:
    sizes = Counter(row.shard for row in rows)
    expected = [(shard, slot) for shard, size in sizes.items() for slot in range(size)]
    assert row_multiset((row.shard, row.slot) for row in rows) == row_multiset(expected)


def test_shard_sizes_are_proportional_to_weights(spark):
    locations = [(5, "eu", "a"), (1, "eu", "a"), (9, "eu", "b"), (0, "us", "a")]
    shards = [Shard(*location, weight) for weight, location in enumerate(locations, 1)]
    tree = ShardTree((*shards, Shard(2, "asia", "a", 0)))
    counts = row_multiset(spark.range(NUM_KEYS).select(tree.shard_of(F.col("id"))))
    assert counts == pytest.approx(
        {(s.number,): NUM_KEYS * s.weight / 10 for s in shards}, rel=0.05
    )


def test_adding_region_moves_proportional_share_only_to_new_shard(spark):
    moved = moves(spark, TREE, TREE.with_shard("new", "rack"))
    assert moved == pytest.approx({(old, 8): 1 / 72 for old in range(8)}, rel=0.15)


def test_rows_move_only_to_subtrees_with_increased_weight(spark):
    moved = moves(spark, TREE, TREE.with_shard("region-0", "rack-0"))
    allowed = {0: {8}, 1: {0, 1, 8}, 2: {0, 1, 2, 3, 8}, 3: {0, 1, 2, 3, 8}}
    assert all(new in allowed[old // 2] for old, new in moved)
    assert sum(
        fraction for (_, new), fraction in moved.items() if new == 8
    ) == pytest.approx(1 / 9, 0.05)


def test_pinned_weights_limit_rebalancing_to_one_rack(spark):
    pinned = replace(TREE, pinned={("region-0",): 4, ("region-0", "rack-0"): 2})
    assert set(moves(spark, TREE, pinned.with_shard("region-0", "rack-0"))) == {
        (0, 8),
        (1, 8),
    }


def test_slots_are_contiguous_with_edge_case_rows_and_hot_key(spark):
    rows = (
        EDGE_CASE_ROWS
        + [(7, "same", "a")] * 500
        + [(n, "other", "a") for n in range(100, 400)]
    )
    docs = corpora.with_conflicting_columns(documents(spark, rows))
    with overridden(spark, no_coalescing=True):
        result = assign_shards(docs, TREE).collect()
    assert row_multiset(row[:3] for row in result) == row_multiset(rows)
    assert len({(row.doc_id, row.shard) for row in result}) == len(
        {row[0] for row in rows}
    )
    assert_contiguous_slots(result)
    corpora.assert_extra_columns_preserved(result, replaced="shard slot")


def test_handles_empty_input_and_rejects_invalid_trees(spark):
    assert assign_shards(documents(spark, []), TREE).count() == 0
    for shards in [(), (Shard(0, "a", "a"),) * 2, (Shard(0, "a", "a", -1),)]:
        with pytest.raises(ValueError):
            ShardTree(shards)


def test_document_shards_query_assigns_every_document_without_python_udfs(
    spark, data_dir, capsys
):
    result = document_shards(spark, data_dir)
    result.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)
    rows = result.collect()
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in corpora.read_sample_rows(data_dir)
    }
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "key")
        for doc_id, text in texts.items()
    ]
    assert row_multiset(row[:4] for row in rows) == row_multiset(expected)
    assert {row.shard for row in rows} == set(range(8))
    assert {row.grown_shard for row in rows if row.grown_shard != row.shard} == {8}
    assert_contiguous_slots(rows)
