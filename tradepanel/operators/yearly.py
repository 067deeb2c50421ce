"""Window functions for yearly series. With at most one row per year, partitions stay small."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def previous_year_value(value_col: str, series_keys: Sequence[str]) -> Column:
    """Return a column's value in the previous calendar year, or null if that year is missing."""
    window = _year_window(series_keys)
    return F.when(
        F.lag("year").over(window) == F.col("year") - 1, F.lag(value_col).over(window)
    )


def next_year_value(value_col: str, series_keys: Sequence[str]) -> Column:
    """Return a column's value in the next calendar year, or null if that year is missing."""
    window = _year_window(series_keys)
    return F.when(
        F.lead("year").over(window) - 1 == F.col("year"), F.lead(value_col).over(window)
    )


def spell_number(is_start_col: str, series_keys: Sequence[str]) -> Column:
    """Number the spells (runs of rows) in a series, given a flag on each spell's first row."""
    return F.count_if(is_start_col).over(_year_window(series_keys))


def forward_fill_years(
    df: DataFrame,
    series_keys: Sequence[str],
    last_year: int,
    first_year: int | None = None,
) -> DataFrame:
    """Forward-fill the missing years of each series, up to ``last_year``.

    ``source_year`` records the year each row was filled from. If ``first_year`` is given, the first
    row of each series is also backfilled to that year.
    """
    window = _year_window(series_keys)
    start = F.col("year")
    if first_year is not None:
        start = F.when(F.lag("year").over(window).isNull(), first_year).otherwise(start)
    end = F.least(F.lead("year").over(window) - 1, F.lit(last_year))
    return (
        df.withColumns({"source_year": F.col("year"), "_start": start, "_end": end})
        .where(F.col("_start") <= F.col("_end"))
        .withColumn("year", F.explode(F.sequence("_start", "_end")))
        .drop("_start", "_end")
    )


def _year_window(series_keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*series_keys).orderBy("year")
