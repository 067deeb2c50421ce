"""An ordinal quality classifier with a weight per hashed feature and thresholds between grades."""

from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradepanel.llm.common.arrays import Ragged, list_array, sliced_udf, struct_array
from tradepanel.llm.common.rows import select_id_and_text, unnest_columns, nest_columns
from tradepanel.llm.common.shared import share
from tradepanel.llm.quality import ordinal
from tradepanel.llm.quality.features import (
    extract_hashed_features,
    build_model_inputs,
    filter_word_features,
)
from tradepanel.llm.quality.red_flags import find_red_flags
from tradepanel.operators.ordering import first_row_per_key
from tradepanel.storage.scratch import create_small_table

_GRADE_SCHEMA = "grade int, expected_grade double, tail_probability double"
_MODEL_SCHEMA = "grades array<int>, thresholds array<double>, weights array<double>, red_flags array<int>"


@dataclass(frozen=True)
class QualityModel:
    """A fitted model: the sorted ``grades`` seen in training, their ``thresholds`` and ``weights``.

    The last weight applies to texts with any of the ``red_flags``, which are learned from ratings.
    Null or blank texts get the lowest grade with probability 1. A model trained on a single grade
    always predicts it. A model trained on no ratings predicts null and filters nothing out.
    """

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray
    red_flags: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        ratings: DataFrame,
        max_rated: int = 10_000,
        bits: int = 18,
        penalty: float = 0.01,
    ) -> "QualityModel":
        """Train on ``ratings`` of (``doc_id``, integer ``grade``) with ``2 ** bits`` hash buckets.

        Up to ``max_rated`` rated documents are sampled by id hash and featurized on the executors,
        then the model is fitted on the driver. Ratings that contain a null, match no document or
        refer to a blank text are ignored. A document with multiple ratings uses the lowest, and
        texts that share an id are deduplicated to the first in sort order.
        """
        docs = select_id_and_text(docs)
        labels = (
            ratings.groupBy("doc_id")
            .agg(F.min("grade").cast("int").alias("grade"))
            .dropna()
        )
        labels = labels.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        sample = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rated)
        examples = first_row_per_key(
            docs.join(F.broadcast(sample), "doc_id"), ["doc_id"], ["text"]
        )

        def featurize(texts: pa.Array) -> pa.Array:
            features, values = extract_hashed_features(texts)
            values = list_array(pa.array(values), features.lengths)
            return struct_array(features=features.to_arrow(), values=values)

        vector = sliced_udf(featurize, "features array<int>, values array<float>")(
            "text"
        )
        examples = examples.withColumn("vector", vector).select(
            "doc_id", "grade", "vector.*"
        )
        table = examples.toArrow().sort_by("doc_id")
        features, values = (
            table[name].combine_chunks() for name in ("features", "values")
        )
        lengths = features.value_lengths().to_numpy()
        grades, levels = np.unique(
            table["grade"].to_numpy()[lengths > 0], return_inverse=True
        )
        features = Ragged(features.flatten().to_numpy(), lengths[lengths > 0])
        # Only words can be red flags, since any long text has some unusual word shape or repetition.
        red_flags = filter_word_features(
            find_red_flags(features, levels == len(grades) - 1)
        )
        num_features = (1 << bits) + 1
        inputs = build_model_inputs(
            features, values.flatten().to_numpy(), red_flags, num_features
        )
        weights, thresholds = ordinal.fit(*inputs, levels, num_features, penalty)
        return cls(grades, thresholds, weights, red_flags)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        grades, *params, red_flags = (
            spark.read.schema(_MODEL_SCHEMA).parquet(path).first()
        )
        return cls(np.int32(grades), *map(np.array, params), np.int32(red_flags))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a new single-row Parquet table."""
        create_small_table(spark, _MODEL_SCHEMA, [astuple(self)]).write.parquet(path)

    def grade(
        self, docs: DataFrame, min_grade: int, min_probability: float = 0.5
    ) -> DataFrame:
        """Add the most likely ``grade`` and the ``expected_grade`` to each row.

        ``tail_probability`` is P(grade >= ``min_grade``), and ``kept`` is true if it is at least
        ``min_probability``. Predictions depend only on the text, so ids may be null or duplicated.
        """
        rows = nest_columns(docs, graded=self._graded(docs.sparkSession, min_grade))
        is_kept = _passes_threshold(F.col("tail_probability"), min_probability)
        output_columns = "grade", "expected_grade", "tail_probability"
        return unnest_columns(
            rows.select("row", "graded.*"), *output_columns, kept=is_kept
        )

    def select(
        self, docs: DataFrame, min_grade: int, min_probability: float = 0.5
    ) -> DataFrame:
        """Filter to the rows that :meth:`grade` marks as ``kept``, without adding columns."""
        tail_probability = self._graded(docs.sparkSession, min_grade)[
            "tail_probability"
        ]
        return docs.where(_passes_threshold(tail_probability, min_probability))

    def _graded(self, spark: SparkSession, min_grade: int) -> Column:
        if not len(self.grades):
            return F.lit(None).cast(f"struct<{_GRADE_SCHEMA}>")
        shared_model = share(spark, astuple(self))
        predict_udf = sliced_udf(
            lambda texts: _predict(texts, min_grade, *shared_model.value), _GRADE_SCHEMA
        )
        return predict_udf("text")


def _predict(
    texts: pa.Array,
    min_grade: int,
    grades: np.ndarray,
    thresholds: np.ndarray,
    weights: np.ndarray,
    red_flags: np.ndarray,
) -> pa.Array:
    features, values = build_model_inputs(
        *extract_hashed_features(texts), red_flags, len(weights)
    )
    scores = ordinal.linear_scores(features, values, weights)
    tail_probs = ordinal.tail_probabilities(scores, thresholds)
    tail_probs[features.lengths == 0, 1:] = 0
    tail_probs = np.pad(tail_probs, ((0, 0), (0, 1)))
    probabilities = -np.diff(tail_probs)
    return struct_array(
        grade=grades[probabilities.argmax(axis=1)],
        expected_grade=(probabilities * grades).sum(axis=1),
        tail_probability=tail_probs[:, np.searchsorted(grades, min_grade)],
    )


def _passes_threshold(tail_probability: Column, min_probability: float) -> Column:
    return F.coalesce(tail_probability >= min_probability, F.lit(True))
