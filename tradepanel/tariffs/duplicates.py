"""Diagnose the causes of duplicate keys in the tariff panel."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradepanel.operators.columns import columns_except, filter_by_values
from tradepanel.operators.hot_keys import split_hot_keys
from tradepanel.operators.joins import (
    natural_left_join,
    semi_join,
    prevent_broadcast,
    enable_skew_join,
)
from tradepanel.operators.reshape import find_duplicate_keys
from tradepanel.products.crosswalk import PRODUCT_KEY
from tradepanel.schema import PROVENANCE_COLUMNS
from tradepanel.storage.scratch import materialize
from tradepanel.tariffs.panel import PANEL_KEY

_LINE_KEY = ["file_path", "line_no"]


def materialize_duplicate_key_lines(
    harmonized_df: DataFrame,
    reporter: str | None = None,
    revision: str | None = None,
    source_code: str | None = None,
    target_code: str | None = None,
) -> DataFrame:
    """Materialize the distinct lines of each duplicate panel key as a scratch table.

    Measures and extra columns are hashed into a 128-bit digest in ``values``. Filtering by
    ``revision`` or ``source_code`` returns all lines of every key that has a matching line.
    """
    filtered_df = filter_by_values(
        harmonized_df, {"reporter_iso": reporter, "commodity_code": target_code}
    )
    value_cols = columns_except(
        filtered_df, (*PROVENANCE_COLUMNS, *PRODUCT_KEY, *PANEL_KEY)
    )
    # xxhash64 skips nulls, so also hash a null flag for each column.
    hash_inputs = [*value_cols, *map(F.isnull, value_cols)]
    row_hash = F.struct(
        *(F.xxhash64(F.lit(seed), *hash_inputs) for seed in range(2))
    ).alias("values")
    # Lines compress best in file order, so defer deduplication until the duplicate keys are known.
    lines_df = materialize(
        filtered_df.select(*PANEL_KEY, *PRODUCT_KEY, *_LINE_KEY, row_hash), "lines"
    )
    duplicates_df = materialize(_filter_conflicting_lines(lines_df), "duplicates")
    if revision or source_code:
        matched_df = filter_by_values(
            duplicates_df, {"nomen_code": revision, "product_code": source_code}
        )
        keys_df = enable_skew_join(matched_df.select(*PANEL_KEY).distinct())
        return materialize(
            semi_join(prevent_broadcast(duplicates_df), keys_df, PANEL_KEY), "asked"
        )
    return duplicates_df


def explain(lines: DataFrame) -> DataFrame:
    """Return counts for each duplicate key, with flags for the three causes of differing values.

    ``from_merge`` flags differences between source codes, ``from_redelivery`` between files for the
    same code, and ``from_conflict`` within one file. No self-join is needed: a group contains two
    lines that differ in both of two attributes if and only if each attribute varies in the group.
    """
    regular_df, hot_df = split_hot_keys(lines, PANEL_KEY)
    # Repartition by key so that the aggregations by file, source code and key share one shuffle.
    return _classify_duplicate_causes(regular_df.repartition(*PANEL_KEY)).unionByName(
        _classify_duplicate_causes(hot_df)
    )


def raw_lines(lines: DataFrame, raw: DataFrame) -> DataFrame:
    """Return each line's panel key and source code, with its unparsed fields in a ``raw`` struct."""
    raw_records_df = raw.select(
        *_LINE_KEY, F.struct(*columns_except(raw, _LINE_KEY)).alias("raw")
    )
    # Both joins use plain equality, so the joins and the distinct share one shuffle of the raw data.
    matched_df = raw_records_df.join(
        prevent_broadcast(lines.select(*_LINE_KEY)), _LINE_KEY, "left_semi"
    ).distinct()
    return prevent_broadcast(lines.select(*PANEL_KEY, *PRODUCT_KEY, *_LINE_KEY)).join(
        matched_df, _LINE_KEY
    )


def _filter_conflicting_lines(lines_df: DataFrame) -> DataFrame:
    """Keep the distinct lines of keys with conflicting values, in one shuffle except for hot keys."""
    regular_df, hot_df = split_hot_keys(lines_df, PANEL_KEY)
    key_window = Window.partitionBy(*PANEL_KEY)
    values_differ = F.min("values").over(key_window) != F.max("values").over(key_window)
    regular_df = (
        regular_df.withColumn("_varies", values_differ).where("_varies").drop("_varies")
    )
    hot_keys_df = find_duplicate_keys(
        hot_df.select(*PANEL_KEY, "values").distinct(), PANEL_KEY
    )
    hot_df = semi_join(
        prevent_broadcast(hot_df), enable_skew_join(hot_keys_df), PANEL_KEY
    )
    return regular_df.distinct().unionByName(hot_df.distinct())


def _classify_duplicate_causes(lines_df: DataFrame) -> DataFrame:
    min_max_aggs = F.min("low").alias("low"), F.max("high").alias("high")
    values_differ = F.min("low") != F.max("high")
    subgroups_differ = values_differ & (F.count("*") > 1)
    file_stats_df = (
        lines_df.withColumns({"low": F.col("values"), "high": F.col("values")})
        .groupBy(*PANEL_KEY, *PRODUCT_KEY, "file_path")
        .agg(
            *min_max_aggs,
            F.count("*").alias("n_lines"),
            values_differ.alias("from_conflict"),
        )
    )
    rollup_aggs = F.sum("n_lines").alias("n_lines"), F.bool_or("from_conflict").alias(
        "from_conflict"
    )
    key_stats_df = (
        file_stats_df.groupBy(*PANEL_KEY, *PRODUCT_KEY)
        .agg(*min_max_aggs, *rollup_aggs, subgroups_differ.alias("from_redelivery"))
        .groupBy(*PANEL_KEY)
        .agg(
            *rollup_aggs,
            F.count("*").alias("n_sources"),
            subgroups_differ.alias("from_merge"),
            F.bool_or("from_redelivery").alias("from_redelivery"),
        )
    )
    row_counts_df = find_duplicate_keys(
        lines_df.select(*PANEL_KEY, "values").distinct(), PANEL_KEY
    )
    file_counts_df = lines_df.groupBy(*PANEL_KEY).agg(
        F.count_distinct("file_path").alias("n_files")
    )
    count_cols = "n", "n_lines", "n_files", "n_sources"
    cause_cols = "from_merge", "from_redelivery", "from_conflict"
    return reduce(
        natural_left_join, (key_stats_df, row_counts_df, file_counts_df)
    ).select(*PANEL_KEY, *count_cols, *cause_cols)
