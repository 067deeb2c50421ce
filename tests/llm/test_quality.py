import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text
from tests.support import row_multiset, table
from tradepanel.llm import recipe
from tradepanel.llm.common.arrays import Ragged
from tradepanel.llm.quality import ordinal
from tradepanel.llm.quality.classifier import QualityModel
from tradepanel.llm.quality.red_flags import find_red_flags, has_red_flag
from tradepanel.llm.queries import quality_grades

RATING_SCHEMA = "doc_id long, grade int"
GRADES = (1, 3, 4, 9)


def generate_graded_text(seed: int) -> str:
    """Generate synthetic text in which lower grades have more corrupted words."""
    rng = random.Random(seed)
    noise_rate = (0.9, 0.45, 0.12, 0)[seed % 4]
    return " ".join(
        "$$$" if rng.random() < noise_rate else w
        for w in generate_text(seed, 200).split()
    )


@pytest.fixture(scope="module")
def model(spark):
    docs = documents(spark, [(n, generate_graded_text(n)) for n in range(400)])
    ratings = [(n, GRADES[n % 4]) for n in range(2000)] + [
        (None, 7),
        (5, None),
        (6, 20),
    ]
    return QualityModel.fit(
        docs, table(spark, RATING_SCHEMA, ratings), max_rated=200, bits=14
    )


def test_ordinal_fit_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(1)
    weights = np.array([2, -1, 0.5])
    thresholds = [-1, 0.2, 2]
    values = rng.normal(size=(20_000, 3))
    levels = np.searchsorted(
        thresholds, values @ weights + rng.logistic(size=len(values))
    )
    features = Ragged(np.tile(np.arange(3), len(values)), np.full(len(values), 3))
    fitted = ordinal.fit(features, values.ravel(), levels, 3, penalty=0.01)
    assert np.concatenate(fitted) == pytest.approx([*weights, *thresholds], abs=0.08)


def test_predicts_grades_for_held_out_texts(spark, model):
    docs = documents(spark, [(n, generate_graded_text(n)) for n in range(1000, 1200)])
    rows = sorted(
        model.grade(docs, min_grade=4).collect(), key=lambda row: row.expected_grade
    )
    assert (
        model.grades.tolist() == list(GRADES) and (np.diff(model.thresholds) > 0).all()
    )
    assert np.mean([row.grade == GRADES[row.doc_id % 4] for row in rows]) > 0.95
    tail_probs = [row.tail_probability for row in rows]
    assert tail_probs == sorted(tail_probs) and [row.kept for row in rows] == [
        p >= 0.5 for p in tail_probs
    ]
    assert row_multiset(model.select(docs, min_grade=4)) == row_multiset(
        row[:3] for row in rows if row.kept
    )


def test_red_flags_require_evidence_from_multiple_texts():
    common = 1
    slur = 2
    rare = 3
    mislabelled = 4
    duplicated = range(100, 150)
    high_quality = [[common]] * 2000 + [[common, mislabelled]]
    low_quality = (
        [[common, slur]] * 20 + [[common, rare]] * 2 + [[common, mislabelled]] * 80
    )
    texts = high_quality + low_quality + [[common, *duplicated]] * 30
    features = Ragged(
        np.concatenate(texts, dtype=np.int32), np.array(list(map(len, texts)))
    )
    red_flags = find_red_flags(features, np.arange(len(texts)) < len(high_quality))
    assert red_flags.tolist() == [slur, mislabelled]
    expected_flags = [slur in text or mislabelled in text for text in texts]
    assert has_red_flag(features, red_flags).tolist() == expected_flags
    assert not len(find_red_flags(features, np.ones(len(texts), bool)))


def test_single_toxic_word_lowers_grade_of_long_text(spark, tmp_path):
    def make_text(seed: int, length: int) -> str:
        # The slurs are made up for the test.
        return generate_text(seed, length) + (
            f" Grobnak{seed % 3}!" if seed % 4 == 0 else ""
        )

    ratings = table(spark, RATING_SCHEMA, [(n, int(n % 4 > 0)) for n in range(400)])
    fitted = QualityModel.fit(
        documents(spark, [(n, make_text(n, 100)) for n in range(400)]), ratings
    )
    fitted.save(spark, f"{tmp_path}/model")
    held_out = documents(spark, [(n, make_text(n, 5000)) for n in range(1000, 1024)])
    for model in (fitted, QualityModel.load(spark, f"{tmp_path}/model")):
        selected_ids = sorted(
            row.doc_id for row in model.select(held_out, min_grade=1).collect()
        )
        assert selected_ids == [n for n in range(1000, 1024) if n % 4]


def test_grades_edge_case_rows_and_rejects_blank_texts(spark, model):
    docs = corpora.with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    rows = model.grade(docs, min_grade=2).collect()
    assert row_multiset(row[:3] for row in rows) == row_multiset(EDGE_CASE_ROWS)
    assert {row[-4:] for row in rows if not corpora.words(row.text)} == {
        (1, 1, 0, False)
    }
    assert {row.grade for row in rows if row.doc_id in (0, 7)} == {9}
    corpora.assert_extra_columns_preserved(rows, replaced="grade kept")
    corpora.assert_extra_columns_preserved(model.select(docs, min_grade=2).collect())
    assert model.grade(documents(spark, []), min_grade=2).collect() == []


@pytest.mark.parametrize(
    ("ratings", "grade"), [([], None), ([(7, 3), (8, 3), (2, 1)], 3)]
)
def test_model_with_fewer_than_two_classes_keeps_all_rows(spark, ratings, grade):
    docs = corpora.with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    graded = QualityModel.fit(docs, table(spark, RATING_SCHEMA, ratings)).grade(
        docs, min_grade=2
    )
    assert row_multiset(graded.select("grade", "kept")) == row_multiset(
        [(grade, True)] * len(EDGE_CASE_ROWS)
    )


def test_save_and_load_preserves_predictions(spark, model, tmp_path):
    docs = documents(spark, [(n, generate_graded_text(n)) for n in range(8)])
    model.save(spark, f"{tmp_path}/model")
    loaded = QualityModel.load(spark, f"{tmp_path}/model")
    assert row_multiset(loaded.grade(docs, 4)) == row_multiset(model.grade(docs, 4))


def test_predicts_held_out_sample_labels(spark, data_dir):
    docs, labels = (
        spark.read.parquet(f"{data_dir}/{n}.parquet") for n in ("documents", "labels")
    )
    is_even = F.col("doc_id") % 2 == 0
    fitted = QualityModel.fit(docs, recipe.labels_to_grades(labels.where(is_even)))
    held_out = docs.join(labels.where(~is_even), "doc_id")
    rows = fitted.grade(held_out, recipe.TOXIC_PROSE).collect()
    for quality, min_recall in ((1, 0.99), (0, 0.9)):
        assert (
            np.mean([row.kept == quality for row in rows if row.quality == quality])
            >= min_recall
        )


def test_rejects_toxic_and_keeps_clean_held_out_texts(spark, data_root):
    sample_dir = data_root / "sf0.1"
    docs, labels = (
        spark.read.parquet(f"{sample_dir}/{n}.parquet") for n in ("documents", "labels")
    )
    is_held_out = F.col("doc_id") % 4 == 0
    fitted = QualityModel.fit(docs, recipe.labels_to_grades(labels.where(~is_held_out)))
    held_out = docs.join(labels.where(is_held_out), "doc_id")
    rows = fitted.grade(held_out, recipe.MIN_GRADE).collect()
    assert np.mean([row.kept for row in rows if row.quality and not row.toxic]) >= 0.99
    assert np.mean([row.kept for row in rows if row.toxic]) <= 0.1
    assert np.mean([row.kept for row in rows if not row.quality]) <= 0.02


def test_quality_grades_query_grades_every_document(spark, tiny_dir):
    ids = [row.doc_id for row in quality_grades(spark, tiny_dir).dropna().collect()]
    assert sorted(ids) == sorted(
        row["doc_id"] for row in corpora.read_sample_rows(tiny_dir)
    )
