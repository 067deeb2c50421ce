"""Train a trigram model on a full corpus and score documents with it.

No n-grams are pruned, so the model grows with the corpus and is never loaded onto a single node. It
is stored as a folder of trie shards, and both training and scoring shuffle trigrams to the shard
that owns them.
"""

import json
from collections.abc import Iterator, Sequence
from dataclasses import asdict, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradepanel.llm.common import parcels
from tradepanel.llm.common.arrays import slice_batches, hash_columns, run_start_mask
from tradepanel.llm.common.parcels import PACKET_SCHEMA, PacketRouter
from tradepanel.llm.common.rows import unnest_columns
from tradepanel.llm.common.shared import share
from tradepanel.llm.ngrams.shards import (
    ModelConfig,
    ShardLayout,
    counted,
    extract_trigrams,
)
from tradepanel.llm.ngrams.succinct import decode_varints
from tradepanel.llm.ngrams.vocabulary import Vocabulary, rank_words
from tradepanel.operators.joins import prevent_broadcast
from tradepanel.session import SHUFFLE_CLEANUP_CONFIG, default_settings
from tradepanel.storage.locations import Location
from tradepanel.storage.scratch import release, scratch_path, temporary_scratch

# Bytes of encoded token ids that a task processes at a time, at about two bytes per token.
_ID_BYTES = 1 << 20


class TrigramModel:
    """A trained trigram model stored in a shared folder.

    A text's tokens are its words, with ASCII letters lowercased, plus one end token, so a null or
    empty text has one token. Every row is counted and scored independently, even if its id is null
    or duplicated. A model trained on an empty dataset scores every text as 0.
    """

    def __init__(self, folder: Location, vocabulary: Vocabulary, shards: ShardLayout):
        self.folder = folder
        self._vocabulary = vocabulary
        self._shards = shards

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        folder: str | None = None,
        settings: ModelConfig = ModelConfig(),
    ) -> "TrigramModel":
        """Train on all of ``docs`` and write the model to a new ``folder`` (default: scratch)."""
        model = cls._with_words(docs, folder, settings)
        encoded_df = model._vocabulary.encode(docs, ["doc_id"])
        model._learn(encoded_df)
        release(encoded_df)
        return model

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "TrigramModel":
        """Load a fully trained model from ``folder``."""
        location = Location(spark, folder)
        summary = json.loads((location / "model.json").read_text())
        vocabulary = Vocabulary(
            _read_parquet(spark, location / "words"), summary["texts"]
        )
        settings = ModelConfig(**summary["settings"])
        shards = ShardLayout(str(location / "shards"), settings, vocabulary.unigrams)
        return cls(
            location,
            vocabulary,
            _with_hot_bigrams(shards, _read_parquet(spark, location / "hot")),
        )

    @property
    def summary(self) -> dict:
        """Model metadata: settings, text, token, n-gram and shard counts, and total shard bytes."""
        return json.loads((self.folder / "model.json").read_text())

    def score(self, docs: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
        """Return the ``columns`` (default: all) of each document with its scores.

        Adds ``n_tokens``, ``n_known`` (in-vocabulary tokens), ``train_tokens``, ``base_score``
        (unigram log10 probability), ``score`` (trigram log10 probability) and ``perplexity``.
        """
        return self._scored(self._vocabulary.encode(docs, columns))

    @classmethod
    def train_and_score(
        cls,
        docs: DataFrame,
        held_out_col: str,
        columns: Sequence[str] | None = None,
        settings: ModelConfig = ModelConfig(),
    ) -> DataFrame:
        """Train on the rows where ``held_out_col`` is false or null, then score all rows.

        Equivalent to :meth:`train` followed by :meth:`score`, but encodes each text only once.
        """
        model = cls._with_words(
            docs.where(_is_not_true(F.col(held_out_col))), None, settings
        )
        passthrough_cols = (
            None if columns is None else list(dict.fromkeys([*columns, held_out_col]))
        )
        encoded_df = model._vocabulary.encode(docs, passthrough_cols)
        model._learn(
            encoded_df.where(_is_not_true(F.col("row").getField(held_out_col)))
        )
        return model._scored(encoded_df)

    @classmethod
    def _with_words(
        cls, docs: DataFrame, folder: str | None, settings: ModelConfig
    ) -> "TrigramModel":
        spark = docs.sparkSession
        location = Location(spark, folder or scratch_path(spark, "trigrams"))
        with temporary_scratch():
            rank_words(docs).write.parquet(str(location / "words"))
        vocabulary = Vocabulary(_read_parquet(spark, location / "words"), docs.count())
        shards = ShardLayout(str(location / "shards"), settings, vocabulary.unigrams)
        return cls(location, vocabulary, shards)

    def _learn(self, encoded_df: DataFrame) -> None:
        _find_hot_bigrams(encoded_df, self._shards).write.parquet(
            str(self.folder / "hot")
        )
        hot_bigrams_df = _read_parquet(encoded_df.sparkSession, self.folder / "hot")
        shards = self._shards = _with_hot_bigrams(self._shards, hot_bigrams_df)
        (self.folder / "shards").make_folder()
        summary = {
            "settings": asdict(shards.settings),
            "texts": int(shards.unigrams.run_counts[0]),
            "tokens": shards.unigrams.tokens,
            "shards": shards.count,
            **_build_shards(encoded_df, shards),
        }
        (self.folder / "model.json").write_text(json.dumps(summary))

    def _scored(self, encoded_df: DataFrame) -> DataFrame:
        scored_df = prevent_broadcast(encoded_df.drop("ids")).join(
            _compute_quantised_scores(encoded_df, self._shards), "row_id"
        )
        score = F.col("steps") / self._shards.settings.resolution
        return unnest_columns(
            scored_df,
            "n_tokens",
            "n_known",
            train_tokens=F.lit(self._shards.unigrams.tokens).cast("long"),
            base_score=F.col("base_score"),
            score=score,
            perplexity=F.pow(10, -score / F.col("n_tokens")),
        )


def _find_hot_bigrams(encoded_df: DataFrame, shards: ShardLayout) -> DataFrame:
    """Return the hash and exact count of every bigram that is too frequent for a single shard."""
    shards_bc = share(encoded_df.sparkSession, shards)

    def count_candidate_bigrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "ids", _ID_BYTES):
            prev_ids, word_ids, _ = extract_trigrams(
                decode_varints(batch["ids"]).values
            )
            is_candidate = shards_bc.value.may_be_hot(prev_ids, word_ids)
            hashes, counts = np.unique(
                hash_columns(prev_ids[is_candidate], word_ids[is_candidate]),
                return_counts=True,
            )
            yield pa.record_batch({"pair": hashes, "count": counts})

    partial_counts_df = encoded_df.select("ids").mapInArrow(
        count_candidate_bigrams, "pair long, count long"
    )
    totals_df = partial_counts_df.groupBy("pair").agg(F.sum("count").alias("count"))
    return totals_df.where(F.col("count") >= shards.settings.hot_count)


def _with_hot_bigrams(shards: ShardLayout, hot_bigrams_df: DataFrame) -> ShardLayout:
    hashes, counts = (
        column.to_numpy() for column in hot_bigrams_df.toArrow().sort_by("pair").columns
    )
    return replace(shards, hot_pairs=hashes, hot_pair_counts=counts)


def _build_shards(encoded_df: DataFrame, shards: ShardLayout) -> dict[str, int]:
    spark = encoded_df.sparkSession
    shards_bc = share(spark, shards)
    router = PacketRouter(shards.count)
    stat_cols = ["bigrams", "trigrams", "bytes"]

    def partition_trigrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "ids", _ID_BYTES):
            token_ids = decode_varints(batch["ids"]).values
            records = counted(
                np.stack([*extract_trigrams(token_ids), np.ones_like(token_ids)])
            )
            yield router.send(shards_bc.value.route(*records[:3]), *records)

    def build_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        stats = shards_bc.value.build(
            key[0].as_py(), parcels.reduce_packets(batches, 4, counted)
        )
        yield pa.record_batch([[stat] for stat in stats], stat_cols)

    # Write a file even for shards with no n-grams, so that a missing file is always an error.
    all_shards_df = spark.range(shards.count).select("id", F.lit(None).cast("binary"))
    packets_df = router.deliver(
        encoded_df.select("ids").mapInArrow(partition_trigrams, PACKET_SCHEMA)
    ).union(all_shards_df)
    stats_df = packets_df.groupBy("route").applyInArrow(
        build_shard, ", ".join(f"{name} long" for name in stat_cols)
    )
    with default_settings(spark, SHUFFLE_CLEANUP_CONFIG):
        return (
            stats_df.agg(*(F.sum(name).alias(name) for name in stat_cols))
            .first()
            .asDict()
        )


def _compute_quantised_scores(encoded_df: DataFrame, shards: ShardLayout) -> DataFrame:
    """Score each ``row_id`` in integer quantisation ``steps``, so that sums are exact."""
    shards_bc = share(encoded_df.sparkSession, shards)
    router = PacketRouter(shards.count)

    def build_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "ids", _ID_BYTES):
            token_ids = decode_varints(batch["ids"])
            trigrams = extract_trigrams(token_ids.values)
            row_ids = np.repeat(batch["row_id"].to_numpy(), token_ids.lengths)
            yield router.send(shards_bc.value.route(*trigrams), *trigrams, row_ids)

    def score_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parcels.rebatch_packets(batches):
            routes = batch["route"].to_numpy()
            for start, stop in pairwise(
                [*np.flatnonzero(run_start_mask(routes)), len(routes)]
            ):
                records = parcels.unpack_packets(batch["parcel"][start:stop])
                scores = shards_bc.value.score(routes[start], records[:3])
                yield router.send_sums(records[3], scores)

    queries_df = encoded_df.select("row_id", "ids").mapInArrow(
        build_queries, PACKET_SCHEMA
    )
    # Shards are read-only here, so any number of tasks can serve queries for the same shard.
    partial_scores_df = parcels.shuffle_by_route(router.deliver(queries_df)).mapInArrow(
        score_queries, PACKET_SCHEMA
    )
    return router.totals(partial_scores_df, "row_id", "steps")


def _is_not_true(flag: Column) -> Column:
    return ~flag.eqNullSafe(True)


def _read_parquet(spark: SparkSession, location: Location) -> DataFrame:
    return spark.read.parquet(location.as_pattern())
