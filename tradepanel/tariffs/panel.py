"""Build the tariff panel: yearly tariffs by reporter, harmonized to a single HS revision."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradepanel.operators.columns import move_to_front
from tradepanel.products.crosswalk import PRODUCT_KEY, map_product_codes
from tradepanel.schema import PANEL_REVISION, PROVENANCE_COLUMNS, SCHEDULE_KEY
from tradepanel.tariffs.cleaning import with_current_reporter

PANEL_KEY = (*SCHEDULE_KEY, "commodity_code")


def harmonize_codes(
    cleaned_df: DataFrame, concordance_df: DataFrame, target: str = PANEL_REVISION
) -> DataFrame:
    """Map records to current reporter codes and ``target`` product codes, without deduplicating.

    This needs no shuffle, so prefer it to the panel when duplicates cannot affect the result.
    """
    mapped_df = map_product_codes(
        with_current_reporter(cleaned_df), concordance_df, target
    )
    return move_to_front(mapped_df.drop("reporter_iso_n"), *PRODUCT_KEY, *PANEL_KEY)


def tariff_panel(
    cleaned_df: DataFrame, concordance_df: DataFrame, target: str = PANEL_REVISION
) -> DataFrame:
    """Return the distinct harmonized rows: year, reporter, product, measures and any extra columns.

    Measures are copied, never split or averaged, so merged codes and revised schedules produce
    duplicate keys. Use :func:`tariff_rates` to join the panel to other data.
    """
    return (
        harmonize_codes(cleaned_df, concordance_df, target)
        .drop(*PROVENANCE_COLUMNS, *PRODUCT_KEY)
        .distinct()
    )


def build_panel_with_lineage(
    cleaned_df: DataFrame, concordance_df: DataFrame, target: str = PANEL_REVISION
) -> DataFrame:
    """Build the panel, keeping each row's source revision and product code."""
    return (
        harmonize_codes(cleaned_df, concordance_df, target)
        .drop(*PROVENANCE_COLUMNS)
        .distinct()
    )


def tariff_rates(panel_df: DataFrame) -> DataFrame:
    """Aggregate the panel to one rate per year, reporter and product: the mean ``simple_average``."""
    return (
        panel_df.dropna(subset=[*PANEL_KEY, "simple_average"])
        .groupBy(*PANEL_KEY)
        .agg(
            F.avg("simple_average").alias("rate"),
            F.min("simple_average").alias("low_rate"),
            F.max("simple_average").alias("high_rate"),
            F.count("*").alias("n_panel_rows"),
        )
    )
