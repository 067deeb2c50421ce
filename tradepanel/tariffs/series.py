"""Time series analysis of yearly tariff rates by reporter and product."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradepanel.operators.yearly import (
    forward_fill_years,
    previous_year_value,
    spell_number,
)
from tradepanel.schema import RATE_TOLERANCE, STUDY_YEARS
from tradepanel.tariffs.panel import PANEL_KEY

SERIES_KEY = ("reporter_iso", "commodity_code")


def compute_year_over_year_changes(rates_df: DataFrame) -> DataFrame:
    """Return all rate cuts and increases between consecutive calendar years."""
    change = F.col("rate") - F.col("previous_rate")
    return (
        rates_df.select(
            *PANEL_KEY,
            previous_year_value("rate", SERIES_KEY).alias("previous_rate"),
            "rate"
        )
        .where(F.abs(change) > RATE_TOLERANCE)
        .withColumn("direction", F.when(change < 0, "cut").otherwise("rise"))
    )


def fill_missing_years(
    rates_df: DataFrame, years: tuple[int, int] = STUDY_YEARS
) -> DataFrame:
    """Forward-fill rates into missing years, through the end of the period."""
    reported_df = rates_df.where(F.col("year").between(*years)).select(
        *PANEL_KEY, "rate"
    )
    filled_df = forward_fill_years(reported_df, SERIES_KEY, last_year=years[1])
    return filled_df.withColumn("is_filled", F.col("source_year") < F.col("year"))


def build_rate_spells(rates_df: DataFrame) -> DataFrame:
    """Group consecutive years with an unchanged rate into spells (gaps and islands)."""
    is_unchanged = (
        F.abs(F.col("rate") - previous_year_value("rate", SERIES_KEY)) <= RATE_TOLERANCE
    )
    return (
        rates_df.withColumn("starts", ~F.coalesce(is_unchanged, F.lit(False)))
        .withColumn("spell", spell_number("starts", SERIES_KEY))
        .groupBy(*SERIES_KEY, "spell")
        .agg(
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            F.min_by("rate", "year").alias("rate"),
        )
        .drop("spell")
    )


def find_rate_outliers(
    rates_df: DataFrame, min_years: int = 5, mad_threshold: float = 10
) -> DataFrame:
    """Find rates far from their series median, which are likely unit or data entry errors.

    The median absolute deviation (MAD) is floored at one percentage point, because most series are
    nearly constant. ``score`` is the signed deviation from the median divided by the floored MAD.
    """
    # collect_list is safe here because a series has only one entry per year.
    series_df = (
        rates_df.groupBy(*SERIES_KEY)
        .agg(F.collect_list(F.struct("year", "rate")).alias("years"))
        .where(F.size("years") >= min_years)
        .withColumn("median_rate", _array_median(F.col("years.rate")))
    )
    abs_deviations = F.transform(
        "years.rate", lambda rate: F.abs(rate - F.col("median_rate"))
    )
    floored_mad = F.greatest(_array_median(abs_deviations), F.lit(1.0))
    deviation = F.col("rate") - F.col("median_rate")
    return (
        series_df.withColumn("spread", floored_mad)
        .select(*SERIES_KEY, "median_rate", "spread", F.inline("years"))
        .where(F.abs(deviation) - mad_threshold * F.col("spread") > RATE_TOLERANCE)
        .select(
            *PANEL_KEY,
            "rate",
            "median_rate",
            (deviation / F.col("spread")).alias("score")
        )
    )


def _array_median(values: Column) -> Column:
    sorted_values = F.sort_array(values)
    size = F.size(values)
    lower_index = F.shiftright(size - 1, 1)
    upper_index = F.shiftright(size, 1)
    return F.get(sorted_values, lower_index) / 2 + F.get(sorted_values, upper_index) / 2
