import random
from datetime import datetime, timedelta
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tests.support import row_multiset, overridden, table
from tradepanel.operators import columns, joins, ordering, reshape, yearly
from tradepanel.operators.hot_keys import split_hot_keys
from tradepanel.operators.median import clamp_to_median_bracket
from tradepanel.operators.periods import build_value_periods


def test_require_columns_reports_all_missing_columns(spark):
    with pytest.raises(columns.MissingColumnsError, match="sales lacks .*: b, c"):
        columns.require_columns(table(spark, "a int", []), "abc", "sales")


def test_clean_names_resolves_name_collisions(spark):
    df = spark.range(1).select(
        *(F.lit(1).alias(name) for name in ("MinRate", "min.rate", "%"))
    )
    assert columns.clean_names(df).columns == ["min_rate", "min_rate_2", "x"]


def test_selects_columns_by_position(spark):
    df = table(spark, "a int, b int, c int, d int", [])
    assert columns.move_to_front(df, "c", "b").columns == list("cbad")
    assert columns.select_range(df, "b", "d").columns == list("bcd")
    assert columns.select_range(df, "c", "a").columns == list("cba")


def test_map_columns_by_type(spark):
    df = table(spark, "a string, b int, c string", [("x", 1, "y")])
    assert row_multiset(
        columns.map_columns_by_type(df, StringType, F.upper, "c")
    ) == row_multiset([("X", 1, "y")])


def test_natural_left_join_is_null_safe_and_keeps_all_matches(spark):
    left_df = table(spark, "k string, a int", [("x", 1), (None, 2), ("", 3)])
    right_df = table(spark, "b int, k string", [(7, "x"), (8, "x"), (9, None)])
    expected = [("x", 1, 7), ("x", 1, 8), (None, 2, 9), ("", 3, None)]
    assert row_multiset(joins.natural_left_join(left_df, right_df)) == row_multiset(
        expected
    )
    with pytest.raises(ValueError):
        joins.natural_left_join(left_df, right_df.drop("k"))


@pytest.mark.parametrize(
    ("known", "left_over"), [(["x", None], ["q"]), (["x", "x"], [None, "q"])]
)
def test_anti_join_is_null_safe(spark, known, left_over):
    keys_df = table(spark, "k string", zip(["x", None, "q"]))
    unmatched_df = joins.anti_join(keys_df, table(spark, "k string", zip(known)), ["k"])
    assert row_multiset(unmatched_df) == row_multiset(zip(left_over))


def test_salted_join_matches_inner_join_and_distributes_hot_key(spark):
    left_df = table(
        spark, "k int, a int", [(1, a) for a in range(40)] + [(2, 0), (2, 0), (None, 0)]
    )
    right_df = table(
        spark, "k int, b int", [(1, b) for b in range(60)] + [(2, 0), (3, 0), (None, 0)]
    )
    joined_df = joins.salted_join(left_df, right_df, ["k"], lane_rows=4)
    assert row_multiset(joined_df) == row_multiset(left_df.join(right_df, "k"))
    assert (
        joined_df.where("k = 1").select(F.spark_partition_id()).distinct().count() > 4
    )


def test_nest_unnest_round_trip_preserves_rows(spark):
    rows = [("a", 2, "x"), ("a", 1, None), ("a", 1, None), (None, None, None)]
    nested_df = reshape.nest(table(spark, "k string, n int, s string", rows), ["k"])
    assert nested_df.count() == 2
    assert row_multiset(reshape.unnest(nested_df)) == row_multiset(rows)
    assert ("a", 3, 2, "x") in row_multiset(
        reshape.unnest(nested_df, position="position")
    )


def test_union_by_name_fills_missing_columns_with_null(spark):
    dfs = [
        table(spark, "a int, b int", [(1, 2)]),
        table(spark, "c int, a int", [(3, 4)]),
    ]
    assert row_multiset(reshape.union_by_name(dfs)) == row_multiset(
        [(1, 2, None), (4, None, 3)]
    )


def test_apply_by_key_drops_unlisted_keys(spark):
    df = table(spark, "k string, n int", [("a", 1), ("b", 2), ("c", 3), (None, 4)])
    tagged_df = reshape.apply_by_key(
        df,
        "k",
        ["a", None],
        lambda key, group_df: group_df.withColumn("tag", F.lit(str(key))),
    )
    assert row_multiset(tagged_df) == row_multiset([("a", 1, "a"), (None, 4, "None")])


@pytest.mark.parametrize("has_copies", [False, True])
def test_number_rows_is_gapless_across_range_partitions(spark, has_copies):
    values = [None] * 30 + [5] * 3000 + list(range(600))
    random.Random(1).shuffle(values)
    df = table(spark, "v int", zip(values)).repartition(5)
    with overridden(spark, no_coalescing=True):
        numbered_df = ordering.number_rows(df, ["v"], has_copies=has_copies)
    sorted_values = sorted(values, key=lambda value: (value is None, value))
    assert row_multiset(numbered_df) == row_multiset(enumerate(sorted_values, 1))
    assert len(numbered_df.inputFiles()) > 1
    n_hot_key_partitions = (
        numbered_df.where("v = 5").select(F.input_file_name()).distinct().count()
    )
    assert (n_hot_key_partitions > 2) == has_copies


def test_first_row_selection_returns_whole_rows_with_nulls_last(spark):
    rows = [
        ("a", None, "p"),
        ("a", 2, "q"),
        ("a", 1, None),
        (None, 3, "r"),
        (None, 4, "s"),
    ]
    df = table(spark, "k string, n int, s string", rows)
    assert row_multiset(ordering.first_row_per_key(df, ["k"], ["n"])) == row_multiset(
        [rows[2], rows[3]]
    )
    assert row_multiset(ordering.first_n_rows(df, ["n"], 2)) == row_multiset(
        [(1, *rows[2]), (2, *rows[1])]
    )


def test_clamping_preserves_median_and_reduces_cardinality(spark):
    sizes_df = table(spark, "size int", zip([1, 2, 3, 4, 999, 1000, 200_000, 200_001]))
    exploded_df = sizes_df.withColumn(
        "n", F.explode(F.sequence(F.lit(0), "size"))
    ).repartition(7)
    df = exploded_df.withColumn("v", F.when(F.col("n") > 0, F.hash("n", "size") / 7))
    grouped = clamp_to_median_bracket(df, ["size"], "v", "middle", large=1).groupBy(
        "size"
    )
    stats_df = grouped.agg(
        F.median("v"), F.median("middle"), F.count_distinct("middle")
    )
    for _, exact_median, clamped_median, n_distinct in stats_df.collect():
        assert clamped_median == exact_median and n_distinct < 500


def test_forward_fill_years(spark):
    df = table(spark, "k string, year int", [("a", 2003), ("a", 2005), ("b", 2009)])
    forward_filled = [
        ("a", 2003, 2003),
        ("a", 2004, 2003),
        ("a", 2005, 2005),
        ("a", 2006, 2005),
    ]
    backfilled = [("a", 2002, 2003)] + [("b", year, 2009) for year in range(2002, 2007)]
    assert row_multiset(yearly.forward_fill_years(df, ["k"], 2006)) == row_multiset(
        forward_filled
    )
    assert row_multiset(
        yearly.forward_fill_years(df, ["k"], 2006, first_year=2002)
    ) == row_multiset(forward_filled + backfilled)


def test_value_periods_match_sequential_scan(spark):
    rng = random.Random(3)
    start = datetime(2020, 1, 1)
    rows, expected = [], []
    for series, (count, hours) in enumerate(
        [(1, 9), (6, 24), (12, 900), (300, 400), (90, 700)]
    ):
        times = sorted(
            start + timedelta(hours=h) for h in rng.sample(range(hours), count)
        )
        observations = [
            (series, time, rng.choice([1.0, 1.0, 1.0, 2.0])) for time in times
        ]
        run_starts = [
            next(run) for _, run in groupby(observations, key=lambda row: row[2])
        ]
        end_times = [time for _, time, _ in run_starts[1:]] + [None]
        expected += [
            (s, time, end, v)
            for (s, time, v), end in zip(run_starts, end_times, strict=True)
        ]
        rows += observations
    df = table(spark, "series int, seen timestamp_ntz, rate double", rows)
    assert row_multiset(
        build_value_periods(df, ["series"], "seen", "rate")
    ) == row_multiset(expected)
    superseded_df = df.withColumns({"rate": F.lit(9.0), "line": F.lit(1)})
    tied_df = df.withColumn("line", F.lit(2)).union(superseded_df)
    assert row_multiset(
        build_value_periods(tied_df, ["series"], "seen", "rate", ties=["line"])
    ) == row_multiset(expected)


@pytest.mark.parametrize("hot_key", [-1, None])
def test_split_hot_keys_isolates_hot_key_without_losing_rows(spark, hot_key):
    key_col = F.when(F.col("id") % 5 == 0, F.lit(hot_key)).otherwise(F.col("id"))
    df = spark.range(10_000).withColumn("key", key_col)
    regular_df, hot_df = split_hot_keys(df, ["key"])
    assert row_multiset(regular_df) + row_multiset(hot_df) == row_multiset(df)
    assert (
        hot_df.where(F.col("key").eqNullSafe(hot_key)).count() == 2000
        and hot_df.count() < 2500
    )
    assert split_hot_keys(df, ["id"])[1].isEmpty()
