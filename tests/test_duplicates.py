import re

import pytest

from tests.support import (
    CONCORDANCE_SCHEMA,
    row_multiset,
    overridden,
    physical_plan,
    table,
    tariff_lines,
)
from tradepanel.schema import STUDY_YEARS
from tradepanel.storage.datasets import read_dataset
from tradepanel.storage.scratch import materialize
from tradepanel.tables import Tables
from tradepanel.tariffs import duplicates, queries
from tradepanel.tariffs.cleaning import clean_tariffs
from tradepanel.tariffs.panel import harmonize_codes


def test_raw_lines_are_shuffled_once_and_deduplicated(spark, capsys):
    raw_df = tariff_lines(spark, {}, {"simple_average": "6"}, {"product_code": "alone"})
    raw_df = materialize(raw_df.union(raw_df), "raw")
    harmonized_df = harmonize_codes(
        clean_tariffs(raw_df), table(spark, CONCORDANCE_SCHEMA, [])
    )
    duplicate_lines_df = duplicates.materialize_duplicate_key_lines(harmonized_df)
    with overridden(spark, no_broadcast=True):
        joined_df = duplicates.raw_lines(duplicate_lines_df, raw_df)
        joined_df.explain()
    # Expect one shuffle of the raw text, plus one of the duplicate-key lines for each of the two joins.
    assert len(re.findall(r"\bExchange ", capsys.readouterr().out)) == 3
    assert row_multiset(
        joined_df.select("line_no", "raw.simple_average")
    ) == row_multiset([(1, "5"), (2, "6")])


def test_duplicate_key_detection_uses_single_shuffle(spark, data_dir, monkeypatch):
    plans = {}

    def materialize_spy(df, label):
        plans[label] = physical_plan(df)
        return materialize(df, label)

    monkeypatch.setattr(duplicates, "materialize", materialize_spy)
    with overridden(spark, no_broadcast=True):
        queries.explain_duplicate_keys(spark, data_dir)
    assert "SortMergeJoin" not in plans["lines"]
    assert plans["duplicates"].count("Exchange ") == 1


def test_raw_lines_are_filtered_to_study_years_before_join(
    spark, odd_dir, tmp_path, monkeypatch
):
    original_raw_lines = duplicates.raw_lines
    captured_args = []

    def raw_lines_spy(lines_df, raw_df):
        captured_args.extend([lines_df, raw_df])
        return original_raw_lines(lines_df, raw_df)

    monkeypatch.setattr(duplicates, "raw_lines", raw_lines_spy)
    queries.explain_duplicate_keys(spark, odd_dir, lines_path=str(tmp_path))
    (lines_df, raw_df), tables = captured_args, Tables(spark, odd_dir)
    in_period_df = tables.parsed.where(tables.parsed.year.between(*STUDY_YEARS))
    assert raw_df.count() == in_period_df.count() < tables.lines.count()
    assert (
        row_multiset(read_dataset(spark, str(tmp_path)))
        == row_multiset(original_raw_lines(lines_df, tables.lines))
        != row_multiset([])
    )


@pytest.mark.parametrize("n_unknown", [2, 600], ids=["usual", "hot"])
def test_null_key_duplicates_are_counted_consistently_under_skew(spark, n_unknown):
    null_key_fields = {
        "file_path": "in/unnamed.CSV",
        "nomen_code": "H3",
        "product_code": None,
    }
    raw_df = tariff_lines(
        spark,
        *({"product_code": str(code)} for code in range(2400)),
        {"product_code": "7", "simple_average": None},
        *[null_key_fields] * (n_unknown - 1),
        null_key_fields | {"product_code": "unlisted", "rate_note": "estimated"},
    )
    harmonized_df = harmonize_codes(
        clean_tariffs(raw_df.union(raw_df)), table(spark, CONCORDANCE_SCHEMA, [])
    )
    null_key_row = (2012, None, None, 2, n_unknown, 1, 2, True, False, False)
    conflict_row = (2012, "usa", "7", 2, 2, 1, 1, False, False, True)
    summary_df = duplicates.explain(
        duplicates.materialize_duplicate_key_lines(harmonized_df)
    )
    assert row_multiset(summary_df) == row_multiset([null_key_row, conflict_row])
    filtered_lines_df = duplicates.materialize_duplicate_key_lines(
        harmonized_df, source_code="unlisted"
    )
    assert row_multiset(duplicates.explain(filtered_lines_df)) == row_multiset(
        [null_key_row]
    )


def test_empty_input_has_no_duplicate_keys(spark):
    cleaned_df = clean_tariffs(tariff_lines(spark))
    harmonized_df = harmonize_codes(cleaned_df, table(spark, CONCORDANCE_SCHEMA, []))
    assert duplicates.explain(
        duplicates.materialize_duplicate_key_lines(harmonized_df)
    ).isEmpty()
