import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text, words
from tests.support import assert_same_table, row_multiset
from tradepanel.llm.common.arrays import Ragged
from tradepanel.llm.ngrams.model import TrigramModel
from tradepanel.llm.ngrams.shards import ModelConfig, counted
from tradepanel.llm.ngrams.succinct import (
    EliasFano,
    PackedInts,
    decode_varints,
    encode_varints,
)
from tradepanel.llm.ngrams.trie import NOT_FOUND, TrieLevel
from tradepanel.llm.ngrams.vocabulary import Vocabulary, rank_words
from tradepanel.llm.queries import language_model_scores

END_TOKEN = " "
NATURALS = st.integers(0, 20) | st.integers(0, 2**50)


class ReferenceModel:
    """Reference trigram model that implements the same smoothing directly, without quantization."""

    def __init__(self, texts):
        self.grams, self.contexts = Counter(), Counter()
        for text in texts:
            for history, word in self.events(text):
                for start in range(len(history) + 1):
                    self.grams[*history[start:], word] += 1
                    self.contexts[history[start:]] += 1
        self.tokens = [gram[0] for gram in self.grams if len(gram) == 1]

    @staticmethod
    def events(text):
        tokens = (END_TOKEN, *words(text), END_TOKEN)
        return [(tokens[max(i - 2, 0) : i], tokens[i]) for i in range(1, len(tokens))]

    def probability(self, history, word):
        count = self.grams[*history, word]
        context_count = self.contexts[history]
        if not history:
            return (count + 0.1) / (context_count + 0.1 * (len(self.tokens) + 1))
        prior = 5 if len(history) == 2 else 5 * (context_count + 1) ** 0.75
        return (count + prior * self.probability(history[1:], word)) / (
            context_count + prior
        )

    def assert_agrees(self, row, resolution):
        events = self.events(row.text)
        assert row.n_tokens == len(events) and row.train_tokens == self.contexts[()]
        assert row.n_known == sum((word,) in self.grams for _, word in events)
        base_score = sum(math.log10(self.probability((), word)) for _, word in events)
        score = sum(math.log10(self.probability(*event)) for event in events)
        assert row.base_score == pytest.approx(base_score)
        assert row.score == pytest.approx(score, abs=len(events) / resolution)


@settings(deadline=None)
@given(st.lists(st.integers(-(2**54), 2**54)))
def test_packed_ints_round_trip(values):
    packed = PackedInts(iter(PackedInts.encode(np.array(values, np.int64))))
    assert packed[np.arange(len(values))].tolist() == values


@settings(deadline=None)
@given(st.lists(NATURALS, min_size=1, max_size=300), st.lists(NATURALS))
def test_elias_fano_round_trips_and_finds_successors(values, extra_targets):
    values, targets = np.sort(values), np.array([*values, *extra_targets])
    sequence = EliasFano(iter(EliasFano.encode(values)))
    assert sequence[np.arange(len(values))].tolist() == values.tolist()
    indices, is_exact = sequence.successors(targets)
    assert indices.tolist() == np.searchsorted(values, targets).tolist()
    assert is_exact.tolist() == np.isin(targets, values).tolist()


def test_elias_fano_respects_space_bound():
    values = np.sort(np.random.default_rng(0).integers(0, 2**24, 2**16))
    assert 8 * sum(map(len, EliasFano.encode(values))) < len(values) * (2 + 8) + 1024


@settings(deadline=None)
@given(st.sets(st.tuples(st.integers(0, 5), st.integers(0, 9))))
def test_trie_level_finds_only_children_of_given_parent(nodes):
    nodes = sorted(nodes)
    level = TrieLevel(
        iter(TrieLevel.encode(*np.array(nodes, np.int64).reshape(-1, 2).T, 6))
    )
    lookup_keys = [(parent, word) for parent in range(-1, 6) for word in range(25)]
    expected = [nodes.index(key) if key in nodes else NOT_FOUND for key in lookup_keys]
    assert level.children(*np.array(lookup_keys).T).tolist() == expected


@settings(deadline=None)
@given(st.lists(st.lists(NATURALS)))
def test_varints_round_trip(lists):
    ragged = Ragged(
        np.array(sum(lists, []), np.int64), np.array(list(map(len, lists)), np.int64)
    )
    assert decode_varints(encode_varints(ragged)).to_arrow().to_pylist() == lists


@settings(deadline=None)
@given(st.lists(st.tuples(*[st.sampled_from([0, 1, 2**40])] * 3)))
def test_counts_trigrams_with_large_ids(trigrams):
    records = (
        np.array([(*trigram, 1) for trigram in trigrams], np.int64).reshape(-1, 4).T
    )
    assert counted(records).T.tolist() == [
        [*t, n] for t, n in sorted(Counter(trigrams).items())
    ]


def test_edge_case_scores_match_reference_model(spark):
    docs = corpora.with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    docs = docs.withColumn("test", F.col("doc_id").isin(6, 8))
    high_res_config = ModelConfig(resolution=10**6)
    result = TrigramModel.train_and_score(
        docs, "test", settings=high_res_config
    ).collect()
    reference = ReferenceModel(
        text for doc_id, text, _ in EDGE_CASE_ROWS if doc_id not in (6, 8)
    )
    assert row_multiset(row[:3] for row in result) == row_multiset(EDGE_CASE_ROWS)
    corpora.assert_extra_columns_preserved(result, replaced="Score")
    for row in result:
        reference.assert_agrees(row, high_res_config.resolution)


def test_scores_are_independent_of_sharding_with_skewed_bigram(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("tradepanel.llm.common.parcels._FAN_OUT", 4)
    texts = [generate_text(n, 30).replace(" ", " hot pair ", 12) for n in range(60)]
    train_docs, docs = (
        documents(spark, enumerate(subset)) for subset in (texts[:50], texts)
    )
    unsharded_scores = TrigramModel.train(train_docs).score(docs).collect()
    TrigramModel.train(train_docs, f"{tmp_path}/my model", ModelConfig(shard_tokens=64))
    model = TrigramModel.load(spark, f"{tmp_path}/my model")
    assert row_multiset(model.score(docs)) == row_multiset(unsharded_scores)

    reference = ReferenceModel(texts[:50])
    for row in unsharded_scores:
        reference.assert_agrees(row, ModelConfig().resolution)
    assert model.summary["trigrams"] == sum(len(gram) == 3 for gram in reference.grams)
    assert len(list(tmp_path.glob("*/shards/*.arrow"))) == model.summary["shards"] > 40
    for history in [(END_TOKEN,), ("hot", "pair"), ("unseen", "hot")]:
        total = sum(
            reference.probability(history, word)
            for word in [*reference.tokens, "unknown"]
        )
        assert total == pytest.approx(1)


def test_join_fallback_assigns_same_ids_to_rare_words(spark):
    docs = documents(spark, [(n, generate_text(n, 40)) for n in range(20)])
    ranked_words = rank_words(docs.where("doc_id < 15"))
    via_join, via_lookup = (
        Vocabulary(ranked_words, 15, size).encode(docs).drop("row_id")
        for size in (3, 10_000)
    )
    assert row_multiset(via_join) == row_multiset(via_lookup)


def test_empty_model_scores_zero_and_empty_input_returns_no_rows(spark):
    model = TrigramModel.train(documents(spark, []))
    scored = model.score(documents(spark, [(1, "a b")])).select(
        "n_known", "base_score", "score"
    )
    assert row_multiset(scored) == row_multiset([(0, 0, 0)])
    assert model.score(documents(spark, [])).count() == 0


def test_query_matches_reference_sql_and_beats_unigram_baseline_on_held_out_texts(
    spark, data_dir
):
    ids = [row["doc_id"] for row in corpora.read_sample_rows(data_dir)]
    held_out = pa.table(
        {"doc_id": [n for n in ids if zlib.crc32(str(n).encode()) % 10 == 0]}
    )
    expected = corpora.run_reference_query(
        "unigram_scores", data_dir, held_out=held_out
    )
    result = language_model_scores(spark, data_dir)
    assert_same_table(result.select(expected.column_names), expected)
    score, base_score = (
        result.where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    )
    assert 0.8 * base_score < score < 0


def test_shuffled_words_have_higher_perplexity(spark, tiny_dir):
    texts = [row["text"] for row in corpora.read_sample_rows(tiny_dir)]
    test_words = " ".join(texts[180:]).split()
    rows = [
        (0, " ".join(test_words)),
        (1, " ".join(random.Random(0).sample(test_words, len(test_words)))),
    ]
    model = TrigramModel.train(documents(spark, enumerate(texts[:180])))
    ordered, shuffled = model.score(documents(spark, rows)).orderBy("doc_id").collect()
    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert ordered.perplexity < 0.8 * shuffled.perplexity
