"""Support for exact per-group medians without collecting a large group's values in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradepanel.storage.scratch import materialize

# The bracket is ten times wider than the sketch's rank error, so it contains both middle values.
_PERCENTILE_ACCURACY = 10_000
_MEDIAN_BRACKET_QUANTILES = [
    0.5 - 10 / _PERCENTILE_ACCURACY,
    0.5 + 10 / _PERCENTILE_ACCURACY,
]


def clamp_to_median_bracket(
    df: DataFrame, keys: Sequence[str], value_col: str, into: str, large: int = 10_000
) -> DataFrame:
    """Add a low-cardinality column ``into`` with the same median per key as ``value_col``.

    Spark's exact median keeps a count for each distinct value in a group. For groups with more than
    ``large`` values, approximate percentiles give tight bounds around the median, and values
    outside them are clamped. ``df`` is read twice, so it should be materialized.
    """
    bounds = F.percentile_approx(
        value_col, _MEDIAN_BRACKET_QUANTILES, _PERCENTILE_ACCURACY
    )
    group_stats = df.groupBy(*keys).agg(
        F.count(value_col).alias("_size"), bounds.alias("_ends")
    )
    brackets = materialize(group_stats.where(F.col("_size") > large), "brackets")
    lower = F.col("_ends")[0]
    upper = F.col("_ends")[1]
    value = F.col(value_col)
    clamped = F.when(value < lower, lower).when(value > upper, upper).otherwise(value)
    return df.join(brackets, list(keys), "left").select(
        *df.columns, clamped.alias(into)
    )
