"""Test that sketch estimates stay within their documented error bounds."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.support import get_reference_rows
from tradepanel.tariffs import queries, sketches


def test_approx_coverage_is_within_error_bounds(spark, any_dir):
    keys_by_period = defaultdict(list)
    for row in get_reference_rows("clean_tariffs", any_dir):
        key = (row["reporter_iso3"], row["nomen_code"], row["product_code"])
        if None not in key:
            keys_by_period[str(row["year"])].append(key)
            keys_by_period["all"].append(key)
    estimates = queries.approx_tariff_coverage(spark, any_dir).collect()
    assert sorted(row.period for row in estimates) == sorted(keys_by_period)
    for period, n_rows, estimate in estimates:
        assert n_rows == len(keys_by_period[period])
        assert estimate == pytest.approx(
            len(set(keys_by_period[period])), rel=0.03, abs=1
        )


def assert_frequent_rates(estimates_df, exact_counts: Counter):
    estimates_by_rate = {
        rate: (estimate, n_total) for rate, estimate, n_total in estimates_df.collect()
    }
    total = exact_counts.total()
    assert {
        rate for rate, n in exact_counts.items() if n >= 0.01 * total
    } <= estimates_by_rate.keys()
    for rate, (estimate, n_total) in estimates_by_rate.items():
        assert n_total == total and exact_counts[rate] >= 0.005 * n_total
        assert abs(estimate - exact_counts[rate]) <= 0.001 * n_total


def test_approx_frequent_rates_are_within_error_bounds(spark, any_dir):
    exact_counts = Counter(
        row["simple_average"] for row in get_reference_rows("clean_tariffs", any_dir)
    )
    del exact_counts[None]
    assert_frequent_rates(queries.approx_frequent_rates(spark, any_dir), exact_counts)


def test_approx_frequent_rates_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = F.col("id") % 1000
    rate_col = (
        F.when(bucket < 5, 0.0)
        .when(bucket < 10, -0.0)
        .when(bucket < 14, 5.0)
        .when(bucket < 300, 10.0)
        .otherwise(F.col("id") + 0.5)
    )
    rates_df = spark.range(200_000, numPartitions=6).select(
        rate_col.alias("simple_average")
    )
    exact_counts = Counter(rates_df.toArrow()["simple_average"].to_pylist())
    assert_frequent_rates(sketches.approx_frequent_rates(rates_df), exact_counts)
