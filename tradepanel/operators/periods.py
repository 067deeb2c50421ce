"""Collapse timestamped observations into validity periods (SCD type 2)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradepanel.operators.hot_keys import split_hot_keys


def build_value_periods(
    observations: DataFrame,
    series_keys: Sequence[str],
    time_col: str,
    value_col: str,
    ties: Sequence[str] = (),
) -> DataFrame:
    """Return one row per period in which a series has a constant value.

    ``value_col`` and the timestamp ``time_col`` must be non-null. Among observations with the same
    timestamp, the last one ordered by ``ties`` is used. A period runs from ``valid_from`` to
    ``valid_to``, which is the start of the next period, or null for the last.

    A series needs one shuffle and one sort, unless it is too large for one task. In that case its
    periods are first built per day. Only a day's first and last periods can cross midnight, so only
    those are merged across days. ``observations`` is read more than once.
    """
    rows = observations.select(
        *series_keys, *ties, value_col, F.col(time_col).alias("valid_from")
    )
    regular_rows, hot_rows = split_hot_keys(rows, series_keys)
    hot_with_day = hot_rows.withColumn("_day", F.to_date("valid_from"))
    hot_periods = _merge_daily_periods(
        _build_group_periods(hot_with_day, [*series_keys, "_day"], value_col, ties),
        series_keys,
        value_col,
    )
    return (
        _build_group_periods(regular_rows, series_keys, value_col, ties)
        .select(hot_periods.columns)
        .union(hot_periods)
    )


def _build_group_periods(
    df: DataFrame, group_keys: Sequence[str], value_col: str, ties: Sequence[str]
) -> DataFrame:
    """Build each group's periods, with the previous period's value in ``_before``."""
    window = Window.partitionBy(*group_keys).orderBy("valid_from", *ties)
    return (
        df.repartition(*group_keys)
        .withColumn("_next_time", F.lead("valid_from").over(window))
        .where(~F.col("valid_from").eqNullSafe(F.col("_next_time")))
        .withColumn("_before", F.lag(value_col).over(window))
        .where(~F.col(value_col).eqNullSafe(F.col("_before")))
        .withColumn("valid_to", F.lead("valid_from").over(window))
    )


def _merge_daily_periods(
    daily_periods: DataFrame, series_keys: Sequence[str], value_col: str
) -> DataFrame:
    # A day's interior periods are final and each get their own window partition. Its first and
    # last periods go to the partition where _lane is null.
    is_final = F.col("_before").isNotNull() & F.col("valid_to").isNotNull()
    window = Window.partitionBy(*series_keys, "_lane").orderBy("valid_from")
    is_continuation = F.col("_before").isNull() & F.col(value_col).eqNullSafe(
        F.lag(value_col).over(window)
    )
    numbered = (
        daily_periods.withColumn("_lane", F.when(is_final, F.col("valid_from")))
        .withColumns(
            {
                "valid_to": F.coalesce("valid_to", F.lead("valid_from").over(window)),
                "_starts": ~is_continuation,
            }
        )
        .withColumn("_period", F.count_if("_starts").over(window))
    )
    return (
        numbered.groupBy(*series_keys, "_lane", "_period", value_col)
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max_by("valid_to", numbered["valid_from"]).alias("valid_to"),
        )
        .select(*series_keys, "valid_from", "valid_to", value_col)
    )
