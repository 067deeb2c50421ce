"""Helpers for unioning, nesting and counting rows by key."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradepanel.operators.columns import columns_except


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def apply_by_key(
    df: DataFrame,
    key: str,
    values: Iterable,
    transform: Callable[[object, DataFrame], DataFrame],
) -> DataFrame:
    """Call ``transform(value, subset)`` on the rows of each key value and union the results.

    Rows whose key is not in ``values`` are dropped. Each subset is a distributed branch of the
    query plan with its own scan, so keep ``values`` short.
    """
    return union_by_name(
        transform(value, df.where(F.col(key).eqNullSafe(value))) for value in values
    )


def nest(df: DataFrame, keys: Sequence[str], into: str = "data") -> DataFrame:
    """Return one row per key, collecting the other columns into an ascending array of structs.

    Each group becomes a single row, so group sizes must be bounded.
    """
    entries = F.collect_list(F.struct(*columns_except(df, keys)))
    return df.groupBy(*keys).agg(F.sort_array(entries).alias(into))


def unnest(
    df: DataFrame, column: str = "data", position: str | None = None
) -> DataFrame:
    """Explode an array of structs into rows, optionally adding a 1-based ``position`` column."""
    keys = columns_except(df, [column])
    exploded = df.select(*keys, F.posexplode(column).alias("_index", "_entry"))
    position_cols = [(F.col("_index") + 1).alias(position)] if position else []
    return exploded.select(*keys, *position_cols, "_entry.*")


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, with their row count ``n``."""
    return df.groupBy(*keys).agg(F.count("*").alias("n")).where(F.col("n") > 1)
