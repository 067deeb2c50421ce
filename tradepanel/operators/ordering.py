"""Sorting, row numbering and top-N selection without a single-task bottleneck."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradepanel.storage.scratch import materialize

SortOrder = Sequence[str | Column]


def sort_rows(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Sort ``df``. Throughout this module, a plain column name sorts ascending with nulls last."""
    return df.orderBy(*_sort_keys(order_by))


def first_n_rows(df: DataFrame, order_by: SortOrder, n: int) -> DataFrame:
    """Return the first ``n`` rows with their ``position``. Each task keeps only its top ``n``."""
    position = F.row_number().over(Window.orderBy(*_sort_keys(order_by))).cast("long")
    return sort_rows(df, order_by).limit(n).select(position.alias("position"), "*")


def top_rows_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    n: int,
    *,
    rebalance: bool = False
) -> DataFrame:
    """Return the first ``n`` rows for each key, with their ``position`` within the key.

    Spark also applies the limit before the shuffle, so a hot key sends at most ``n`` rows from each
    input partition. This requires sorting each partition in full, and a scan of highly compressed
    files can have many millions of rows per partition. For such input, set ``rebalance`` to first
    redistribute the rows into partitions of Spark's advisory size.
    """
    if rebalance:
        # Rebalancing on the keys directly would keep a hot key in one task to satisfy the window.
        df = (
            df.withColumn("_hash", F.hash(*keys))
            .hint("rebalance", "_hash")
            .drop("_hash")
        )
    position = F.row_number().over(
        Window.partitionBy(*keys).orderBy(*_sort_keys(order_by))
    )
    return df.withColumn("position", position).where(F.col("position") <= n)


def first_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, *, rebalance: bool = False
) -> DataFrame:
    """Deduplicate by key, keeping the first row. Null is treated as a regular key value."""
    return top_rows_per_key(df, keys, order_by, 1, rebalance=rebalance).drop("position")


def number_rows(
    df: DataFrame, order_by: SortOrder, *, has_copies: bool = False
) -> DataFrame:
    """Add ``position``, a consecutive global row number starting at 1.

    The table is range-partitioned and sorted. Each partition numbers its own rows, offset by the
    sizes of the preceding partitions, so only one row per partition is collected. Identical rows
    all land in one partition, so set ``has_copies`` if a row may have many duplicates.
    """
    rows = df
    if has_copies:
        # Materialize the tie-breaker so a retried task sends each duplicate to the same partition.
        rows = materialize(
            df.withColumn("_copy", F.monotonically_increasing_id()), "copies"
        )
        order_by = [*order_by, "_copy"]
    id_columns = {
        "_range": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    # Range boundaries are sampled, so materialize the sorted rows before reading them twice.
    sorted_df = materialize(sort_rows(rows, order_by).withColumns(id_columns), "sorted")
    partition_stats = sorted_df.groupBy("_range").agg(F.count("*"), F.max("_serial"))
    offsets, cumulative_rows = {}, 0
    for partition_id, size, max_row_id in sorted(partition_stats.collect()):
        cumulative_rows += size
        offsets[partition_id] = cumulative_rows - max_row_id
    offset_array = F.lit(
        [offsets.get(i, 0) for i in range(max(offsets, default=0) + 1)]
    )
    position = F.col("_serial") + F.get(offset_array, F.col("_range"))
    return sorted_df.select(position.alias("position"), *df.columns)


def _sort_keys(order_by: SortOrder) -> list[Column]:
    return [F.asc_nulls_last(key) if isinstance(key, str) else key for key in order_by]
