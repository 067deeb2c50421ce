"""Queries that apply each corpus operator to the full ``documents`` table in an input directory."""

import zlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradepanel.llm import recipe
from tradepanel.llm.common.arrays import lengths_to_offsets
from tradepanel.llm.exact_dedup import mark_exact_duplicates
from tradepanel.llm.mixing import plan_mix
from tradepanel.llm.ngrams.model import TrigramModel
from tradepanel.llm.passage_dedup import remove_repeated_passages
from tradepanel.llm.recipe import read_documents
from tradepanel.llm.sharding import ShardTree, assign_shards
from tradepanel.llm.similarity.near_duplicates import assign_near_duplicate_groups
from tradepanel.llm.tokens.encoder import Encoder, resolve_tokenizer_path
from tradepanel.llm.tokens.packing import pack_pieces
from tradepanel.llm.tokens.store import TokenStore
from tradepanel.storage.scratch import scratch_path


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's log10 probability under a trigram model trained on a 90% split."""
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 10).eqNullSafe(0)
    docs = read_documents(spark, data_dir).withColumn("held_out", is_held_out)
    return TrigramModel.train_and_score(docs, "held_out", columns=["doc_id"])


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components at 85% similarity of their 4-word shingles."""
    docs = read_documents(spark, data_dir)
    return assign_near_duplicate_groups(
        docs, width=4, similarity=0.85, columns=["doc_id"]
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards, and again after adding a ninth in a third region."""
    tree = ShardTree.uniform(regions=2, racks=2, shards=2)
    text = F.coalesce("text", F.lit(""))
    docs = read_documents(spark, data_dir).select(
        "doc_id",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    expanded_tree = tree.with_shard("region-2", "rack-0")
    return assign_shards(docs, tree).withColumn(
        "grown_shard", expanded_tree.shard_of(F.col("doc_id"))
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that also occur in an earlier document, and report the removed spans."""
    return remove_repeated_passages(
        read_documents(spark, data_dir).select("doc_id", "text")
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade each document with a model trained on the labels, and flag likely clean prose."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return (
        recipe.train_quality_model(spark, data_dir)
        .grade(docs, recipe.MIN_GRADE)
        .drop("text")
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among those with identical text."""
    return mark_exact_duplicates(read_documents(spark, data_dir), columns=["doc_id"])


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store and return each one's location and token id checksum."""
    encoder = Encoder(resolve_tokenizer_path("word_bpe_49k.json"), end_id=1)
    docs = read_documents(spark, data_dir)
    stored_docs = TokenStore.write(
        docs, encoder, scratch_path(spark, "tokens")
    ).documents()
    return stored_docs.withColumn("ids_crc32", _checksum(F.col("tokens"))).drop(
        "tokens"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into training sequences and return each one's position and checksum."""
    pieces = recipe.build_training_pieces(read_documents(spark, data_dir))
    return pack_pieces(pieces.drop("ids"), recipe.SEQUENCE_TOKENS)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a weighted mix of the sources."""
    docs = read_documents(spark, data_dir)
    return plan_mix(docs, recipe.get_source_weights(docs), columns=["doc_id"])


def _checksum(tokens: Column) -> Column:
    """Compute the CRC-32 of a token id list encoded as little-endian unsigned 32-bit integers."""

    def compute_checksums(token_lists: pa.Array) -> pa.Array:
        ids = token_lists.flatten().to_numpy().astype("<i4", copy=False)
        spans = pairwise(
            lengths_to_offsets(token_lists.value_lengths().to_numpy()).tolist()
        )
        return pa.array(
            [zlib.crc32(ids[start:stop]) for start, stop in spans], pa.int64()
        )

    return F.arrow_udf(compute_checksums, "long")(tokens)
