"""Test physical plan properties that matter on a cluster but are not visible on small inputs."""

import re

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_table, overridden, physical_plan, run_sql
from tradepanel.catalog import available_queries
from tradepanel.definitions import build_definition_sql
from tradepanel.operators.joins import enable_skew_join
from tradepanel.operators.ordering import first_row_per_key
from tradepanel.storage.scratch import materialize
from tradepanel.tables import Tables
from tradepanel.tariffs.deliveries import (
    filter_valid_rates,
    rate_observations,
    rate_versions,
)

QUERIES = available_queries()

# The JVM does not JIT-compile methods above this size, which makes a stage several times slower.
MAX_COMPILED_METHOD_BYTES = 8000


@pytest.fixture
def plan_of(spark, data_dir, capsys):
    def explain(name: str, mode: str = "simple") -> str:
        tables = Tables(spark, data_dir)
        with overridden(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
            df = (
                getattr(tables, name)
                if hasattr(Tables, name)
                else QUERIES[name](spark, data_dir)
            )
            df.explain(mode)
        return capsys.readouterr().out

    return explain


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange ", plan))


@pytest.mark.parametrize(
    "name",
    [
        "sorted_tariff_panel",
        "tariff_rate_history",
        "treaty_blocs",
        "stream_delivery_windows",
    ],
)
def test_results_do_not_depend_on_partitioning_or_session_settings(
    spark, odd_dir, name
):
    conf = {
        "spark.sql.shuffle.partitions": "5",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.ansi.enabled": "false",
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    with overridden(spark, conf, no_broadcast=True):
        assert_same_table(
            QUERIES[name](spark, odd_dir), run_sql(build_definition_sql(name), odd_dir)
        )


def test_scans_use_predicate_pushdown_and_column_pruning(plan_of):
    lookup_plan = plan_of("tariff_point_lookup")
    assert "EqualTo(reporter_iso_n,784), EqualTo(product_code,010310)" in lookup_plan
    universe_plan = plan_of("reporter_universe")
    assert (
        "EqualTo(trade_flow,export)" in universe_plan
        and "trade_value_usd" not in universe_plan
    )
    for name in ("top_tariff_peaks", "tariff_coverage_gaps", "hs_revisions_in_use"):
        assert "rate_note" not in plan_of(name) and "min_rate" not in plan_of(name)


def test_limits_are_applied_before_shuffle(plan_of):
    assert "TakeOrderedAndProject" in plan_of("first_tariff_rows")
    assert re.search("WindowGroupLimit .* Partial", plan_of("first_row_per_tariff_key"))


@pytest.mark.parametrize(
    "name",
    [
        "scan_tariff_csv_files",
        "suggest_country_aliases",
        "country_lookup_checks",
        "gravity_table",
    ],
)
def test_plan_has_no_python_stage_or_cartesian_join(plan_of, name):
    assert not re.search("Python|InArrow|InPandas|Cartesian|NestedLoop", plan_of(name))


@pytest.mark.parametrize(
    "name", ["clean_tariffs", "gravity_table", "tariff_parse_profile"]
)
def test_codegen_methods_stay_below_jit_size_limit(spark, plan_of, name):
    with overridden(spark, {"spark.sql.adaptive.enabled": "false"}):
        method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", plan_of(name, "codegen"))
    assert max(map(int, method_sizes)) < MAX_COMPILED_METHOD_BYTES


def test_treaty_pairs_are_aggregated_without_sort(plan_of):
    assert "Sort" not in plan_of("pairs")


def test_skew_join_splits_hot_key_when_joining_to_own_aggregate(spark, capsys):
    df = spark.range(60_000).withColumn("key", F.col("id") * (F.col("id") % 3))
    joined_df = df.join(enable_skew_join(df.groupBy("key").count()), "key")
    skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    }
    with overridden(spark, skew_conf, no_broadcast=True):
        assert joined_df.toArrow().num_rows == 60_000
        joined_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_first_row_per_tariff_key_sorts_only_after_rebalance(plan_of):
    downstream_plan, rebalance, upstream_plan = plan_of(
        "first_row_per_tariff_key"
    ).partition("REBALANCE")
    assert rebalance and "Sort" in downstream_plan and "Sort" not in upstream_plan


def test_first_row_per_key_splits_skewed_partitions(spark, capsys):
    df = spark.range(60_000, numPartitions=8).withColumn("key", F.col("id") % 2)
    with overridden(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k"}):
        first_rows_df = first_row_per_key(df, ["key"], ["id"], rebalance=True)
        assert sorted(map(tuple, first_rows_df.collect())) == [(0, 0), (1, 1)]
        first_rows_df.explain()
    assert re.search("AQEShuffleRead .*skewed", capsys.readouterr().out)


@pytest.mark.parametrize("step", [rate_observations, rate_versions])
def test_rate_history_step_sorts_only_after_single_shuffle(spark, data_dir, step):
    valid_rates_df = materialize(
        filter_valid_rates(Tables(spark, data_dir).cleaned), "delivered"
    )
    plan = physical_plan(step(valid_rates_df))
    assert count_shuffles(plan) == 1 and "Sort" not in plan.partition("Exchange")[2]
