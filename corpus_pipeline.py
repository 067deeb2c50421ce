"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. The first four return rows of ``documents``
with all columns preserved, and the last returns the sequence pieces with their token ids. Every
stage returns an empty table for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from tradepanel.llm import recipe
from tradepanel.llm.exact_dedup import drop_exact_duplicates
from tradepanel.llm.mixing import mix_sources
from tradepanel.llm.similarity.near_duplicates import drop_near_duplicates
from tradepanel.llm.tokens.packing import pack_pieces
from tradepanel.storage.scratch import (
    promote_to_outer_scope,
    materialize,
    release,
    temporary_scratch,
)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a quality model trained on ``sf_dir`` labels. Null and blank texts are dropped."""
    return recipe.train_quality_model(spark, sf_dir).select(docs, recipe.MIN_GRADE)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the highest id. Null text is treated as empty."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate group. Blank texts are retained."""
    return drop_near_duplicates(docs, width=5, similarity=0.8)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including null, so word counts match source weights."""
    return mix_sources(docs, recipe.get_source_weights(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and assign each piece a sequence and offset."""
    return pack_pieces(recipe.build_training_pieces(docs), recipe.SEQUENCE_TOKENS)


STAGES = [
    ("quality", keep_good_documents),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("mix", mix),
    ("pack", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet."""
    docs = recipe.read_documents(spark, sf_dir)
    for name, stage in STAGES:
        with temporary_scratch():
            result = promote_to_outer_scope(
                materialize(stage(spark, docs, sf_dir), name)
            )
        release(docs)
        docs = result
    return docs
