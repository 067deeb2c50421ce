"""Summaries of each reporter's yearly tariff schedule."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradepanel.operators.median import clamp_to_median_bracket
from tradepanel.operators.ordering import top_rows_per_key
from tradepanel.operators.reshape import nest
from tradepanel.products.crosswalk import PRODUCT_KEY
from tradepanel.schema import RATE_TOLERANCE, SCHEDULE_KEY
from tradepanel.storage.scratch import materialize
from tradepanel.tariffs.cleaning import with_current_reporter
from tradepanel.tariffs.panel import PANEL_KEY

# By international convention, a tariff peak is a rate above 15 percent.
PEAK_RATE_THRESHOLD = 15


def rollup_rates(rates_df: DataFrame) -> DataFrame:
    """Roll up each schedule's rates by heading (four digits), by chapter (two digits) and in total."""
    headings_df = rates_df.groupBy(
        *SCHEDULE_KEY, F.substring("commodity_code", 1, 4).alias("heading")
    ).agg(
        F.count("*").alias("n"),
        F.sum("rate").alias("total"),
        F.min("rate").alias("low"),
        F.max("rate").alias("high"),
    )
    group_by_level = {
        "heading": F.col("heading"),
        "chapter": F.substring("heading", 1, 2),
        "total": F.lit("TOTAL"),
    }
    level_structs = [
        F.struct(F.lit(level).alias("level"), group.alias("product_group"))
        for level, group in group_by_level.items()
    ]
    return (
        headings_df.select("*", F.inline(F.array(*level_structs)))
        .groupBy(*SCHEDULE_KEY, "level", "product_group")
        .agg(
            F.sum("n").alias("n_products"),
            (F.sum("total") / F.sum("n")).alias("mean_rate"),
            F.min("low").alias("low_rate"),
            F.max("high").alias("high_rate"),
        )
    )


def build_reporter_profile(rates_df: DataFrame) -> DataFrame:
    """Compute each schedule's mean and exact median rate, duty-free share and tariff peak share."""
    materialized_df = materialize(rates_df.select(*SCHEDULE_KEY, "rate"), "rates")
    rate = F.col("rate")
    by_schedule = clamp_to_median_bracket(
        materialized_df, SCHEDULE_KEY, "rate", into="middle_rate"
    ).groupBy(*SCHEDULE_KEY)
    return by_schedule.agg(
        F.count("*").alias("n_products"),
        F.avg(rate).alias("mean_rate"),
        F.median("middle_rate").alias("median_rate"),
        F.avg((F.abs(rate) <= RATE_TOLERANCE).cast("int")).alias("duty_free_share"),
        F.avg((rate - PEAK_RATE_THRESHOLD > RATE_TOLERANCE).cast("int")).alias(
            "peak_share"
        ),
    )


def get_top_tariff_peaks(panel_df: DataFrame, n: int = 10) -> DataFrame:
    """Return each schedule's top ``n`` products by maximum rate, breaking ties by lowest code."""
    peaks_df = (
        panel_df.groupBy(*PANEL_KEY).agg(F.max("max_rate").alias("peak_rate")).dropna()
    )
    ranked_df = top_rows_per_key(
        peaks_df, SCHEDULE_KEY, [F.desc("peak_rate"), "commodity_code"], n
    )
    return ranked_df.select(*SCHEDULE_KEY, "position", "commodity_code", "peak_rate")


def nested_schedules(rates_df: DataFrame) -> DataFrame:
    """Return one row per schedule, with a ``data`` array of (commodity_code, rate) structs.

    The array has one entry per distinct code, regardless of the number of input lines. Codes in the
    target revision are not validated, so invalid ones can make it larger than the nomenclature.
    """
    return nest(rates_df.select(*PANEL_KEY, "rate"), SCHEDULE_KEY)


def summarize_nested_schedules(nested_df: DataFrame) -> DataFrame:
    """Return the entry count, product codes and highest rate of each nested schedule."""
    return nested_df.select(
        *SCHEDULE_KEY,
        F.size("data").cast("long").alias("n_entries"),
        F.array_join("data.commodity_code", ",").alias("commodity_codes"),
        F.array_max("data.rate").alias("top_rate"),
    )


def average_rates_by_family(cleaned_df: DataFrame, families_df: DataFrame) -> DataFrame:
    """Compute each schedule's mean rate per product family, which is comparable across revisions.

    Unlike in the panel, each distinct source rate is counted exactly once.
    """
    source_rates_df = with_current_reporter(cleaned_df).select(
        *SCHEDULE_KEY, *PRODUCT_KEY, "simple_average"
    )
    return (
        source_rates_df.dropna()
        .distinct()
        .join(families_df, list(PRODUCT_KEY))
        .groupBy(*SCHEDULE_KEY, "family_id")
        .agg(
            F.count("*").alias("n_observations"),
            F.avg("simple_average").alias("mean_rate"),
        )
    )
