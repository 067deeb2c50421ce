"""Equi-join helpers that handle null keys and data skew.

No join in this module forces a broadcast. Spark broadcasts a side that it finds to be smaller than
``spark.sql.autoBroadcastJoinThreshold``, such as the lookup tables. Above that size it shuffles
both sides, and adaptive query execution (AQE) splits the skewed partitions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradepanel.session import get_task_count


def natural_left_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Left join on all shared column names, using null-safe equality.

    A left row appears once per match, or once with null right columns if it is unmatched.
    """
    join_keys = [name for name in left.columns if name in right.columns]
    if not join_keys:
        raise ValueError("the tables share no column to join on")
    return _null_safe_join(left, right, join_keys, "left")


def semi_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the left rows whose key exists in ``right``, using null-safe equality."""
    return _null_safe_join(left, right.select(*on), on, "left_semi")


def anti_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the left rows whose key does not exist in ``right``.

    Unlike ``NOT IN``, a null on the right removes only the left rows with a null key. Duplicate
    keys on the right do not affect the result, but deduplicate first if there are many.
    """
    return _null_safe_join(left, right.select(*on), on, "left_anti")


def prevent_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that a stored table that grows with the data is not broadcast.

    Spark estimates a scan's size from its file sizes, and Parquet can compress millions of keys
    into a few megabytes.
    """
    return df.hint("merge")


def enable_skew_join(aggregated: DataFrame) -> DataFrame:
    """Enable skew handling for a join against ``aggregated``, which is grouped by the join key.

    Spark splits a skewed join only if both sides come directly from a shuffle, but it would reuse
    the aggregate's partitioning. The coalesce hides that from the planner without moving any rows.
    """
    return aggregated.coalesce(get_task_count(aggregated.sparkSession))


def salted_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], lane_rows: int = 256
) -> DataFrame:
    """Run a many-to-many inner join, salting hot keys to spread their output across tasks.

    AQE detects skew from a join's input size, so it misses keys that are small on both sides but
    produce a large output. Here each key's right rows are hashed into salt buckets of about
    ``lane_rows`` rows, and its left rows are replicated to every bucket.
    """
    on = list(on)
    salt_counts = right.groupBy(*on).agg(
        F.ceil(F.count("*") / lane_rows).alias("_lanes")
    )
    hot_keys = salt_counts.where(F.col("_lanes") > 1)
    n_salts = F.coalesce("_lanes", F.lit(1))
    row_salt = F.pmod(F.xxhash64(*right.columns), n_salts)
    all_salts = F.explode(F.sequence(F.lit(0), n_salts - 1))
    salted = right.join(hot_keys, on, "left").withColumn("_lane", row_salt)
    replicated = left.join(hot_keys, on, "left").withColumn("_lane", all_salts)
    # A fixed partition count stops AQE from coalescing the salted partitions.
    join_keys = [*on, "_lane"]
    n_tasks = get_task_count(left.sparkSession)
    replicated, salted = (
        df.drop("_lanes").repartition(n_tasks, *join_keys)
        for df in (replicated, salted)
    )
    return replicated.join(salted, join_keys).drop("_lane")


def _null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    right_aliases = {key: f"_right_{key}" for key in on}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    joined = left.join(right.withColumnsRenamed(right_aliases), conditions, how)
    return joined.drop(*right_aliases.values())
