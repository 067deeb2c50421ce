"""Inputs and configuration shared by the predefined corpus queries and the pipeline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradepanel.llm.mixing import assign_cyclic_weights
from tradepanel.llm.quality.classifier import QualityModel
from tradepanel.llm.tokens.encoder import Encoder, resolve_tokenizer_path
from tradepanel.llm.tokens.packing import split_into_pieces

# Grades derived from the quality and toxic labels, ordered from worst to best.
JUNK, TOXIC_PROSE, CLEAN_PROSE = range(3)
MIN_GRADE = CLEAN_PROSE
SOURCE_WEIGHTS = (1, 2, 3)
SEQUENCE_TOKENS = 1024


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def labels_to_grades(labels: DataFrame) -> DataFrame:
    """Combine the ``quality`` and ``toxic`` flags into one ``grade``, or null if undetermined."""
    prose_grade = F.when(F.col("toxic") == 1, TOXIC_PROSE).when(
        F.col("toxic") == 0, CLEAN_PROSE
    )
    grade = F.when(F.col("quality") == 0, JUNK).when(F.col("quality") == 1, prose_grade)
    return labels.select("doc_id", grade.alias("grade"))


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train a quality model on the labeled documents in ``data_dir``."""
    ratings = labels_to_grades(spark.read.parquet(f"{data_dir}/labels.parquet"))
    return QualityModel.fit(read_documents(spark, data_dir), ratings)


def get_source_weights(docs: DataFrame) -> DataFrame:
    return assign_cyclic_weights(docs, SOURCE_WEIGHTS)


def build_training_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize documents into pieces that fit in one sequence, each with an ``ids_crc32`` checksum."""
    encoder = Encoder(resolve_tokenizer_path("byte_bpe_50k.json"), end_id=2)
    return split_into_pieces(docs, encoder, SEQUENCE_TOKENS).withColumn(
        "ids_crc32", F.crc32("ids")
    )
