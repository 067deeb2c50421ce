import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_ROWS, documents, words
from tests.support import row_multiset, overridden, table
from tradepanel.llm.mixing import (
    assign_cyclic_weights,
    mix_sources,
    plan_mix,
    compute_source_targets,
    sample_systematically,
)
from tradepanel.llm.queries import source_mix


def assert_valid_mix_plan(rows) -> None:
    """Assert that copy counts are rounded expected values and each source is near its target."""
    rows_by_source = defaultdict(list)
    for row in rows:
        rows_by_source[row.source].append(row)
    for source_rows in rows_by_source.values():
        ((source_size, target),) = {
            (row.source_size, row.target) for row in source_rows
        }
        expected = target / source_size if source_size else 0
        assert source_size == sum(row.size for row in source_rows)
        assert {row.copies for row in source_rows} <= {
            math.floor(expected),
            math.ceil(expected),
        }
        assert all(
            row.taken == row.copies * row.size <= 3 * row.size for row in source_rows
        )
        assert abs(sum(row.taken for row in source_rows) - target) <= max(
            row.size for row in source_rows
        )


@pytest.mark.parametrize(
    ("sources", "share", "targets"),
    [
        ([(100, 1.0), (100, 3.0)], 1, [50, 150]),
        ([(10, 1.0), (140, 1.0), (850, 1.0)], 1, [30, 420, 550]),
        ([(90, None), (0, 5.0), (5, 0.0), (5, 1.0)], 1, [0, 0, 0, 15]),
        ([(100, 1.0), (300, 1.0)], 0.25, [50, 50]),
    ],
)
def test_redistributes_excess_until_no_source_exceeds_its_cap(
    spark, sources, share, targets
):
    rows = [(n, *source) for n, source in enumerate(sources)]
    sources_df = table(spark, "n int, source_size long, weight double", rows)
    actual = [
        row.target
        for row in sorted(compute_source_targets(sources_df, share, 3).collect())
    ]
    assert actual == pytest.approx(targets)


def test_systematic_sampling_is_unbiased_with_fixed_total(spark):
    expected = [0.1, 0.0, 2.5, 0.9, 1.0, 0.5]
    rows = [
        (stratum, n, rate) for stratum in range(1000) for n, rate in enumerate(expected)
    ]
    sampled = sample_systematically(
        table(spark, "stratum int, n int, expected double", rows), ["n"], 0
    )
    means = sampled.groupBy("n").agg(F.avg("copies")).collect()
    assert [mean for _, mean in sorted(means)] == pytest.approx(expected, abs=0.05)
    assert {
        total for _, total in sampled.groupBy("stratum").sum("copies").collect()
    } == {5}


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    weights = assign_cyclic_weights(documents(spark, EDGE_CASE_ROWS), [1, 2, 3])
    assert dict(weights.collect()) == {"B": 1, "a": 2, "b": 3, "é": 1, None: 2}


def test_mix_is_independent_of_partitioning_with_edge_cases_and_skew(spark):
    rows = EDGE_CASE_ROWS + [
        (n, "w " * (n % 90), "b" if n % 9 else "c") for n in range(100, 1500)
    ]
    weights = {"a": 1, "b": 4, None: 2, "absent": 5}
    docs = corpora.with_conflicting_columns(documents(spark, rows))
    plan = plan_mix(docs, weights).collect()
    assert row_multiset((*row[:3], row.size) for row in plan) == row_multiset(
        (*r, len(words(r[1]))) for r in rows
    )
    assert {row.source for row in plan if row.target} == {"a", "b", None}
    assert_valid_mix_plan(plan)
    corpora.assert_extra_columns_preserved(plan, replaced="size target copies")

    with overridden(spark, no_coalescing=True, no_broadcast=True):
        mixed = mix_sources(docs.repartition(7), weights).collect()
    assert row_multiset(row[:3] for row in mixed) == row_multiset(
        row[:3] for row in plan for _ in range(row.copies)
    )
    corpora.assert_extra_columns_preserved(mixed)


def test_empty_input_returns_no_rows(spark):
    empty_docs = documents(spark, [])
    assert (
        mix_sources(empty_docs, assign_cyclic_weights(empty_docs, [1])).collect() == []
    )


def test_query_allocates_full_word_budget_across_sources(spark, data_dir):
    sources = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", "source"
    )
    rows = source_mix(spark, data_dir).join(sources, "doc_id").collect()
    assert len(rows) == sources.count()
    assert_valid_mix_plan(rows)
    source_targets = sorted({(row.source, row.source_size, row.target) for row in rows})
    assert sum(target for *_, target in source_targets) == pytest.approx(
        sum(row.size for row in rows)
    )
    words_per_weight = max(
        target / (n % 3 + 1) for n, (*_, target) in enumerate(source_targets)
    )
    for n, (_, size, target) in enumerate(source_targets):
        assert target == pytest.approx(min(words_per_weight * (n % 3 + 1), 3 * size))
