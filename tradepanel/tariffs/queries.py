"""Tariff report queries over the tables in an input directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradepanel.countries.reporters import reporter_universe
from tradepanel.functions.numbers import to_int
from tradepanel.operators.ordering import first_n_rows, number_rows
from tradepanel.operators.reshape import find_duplicate_keys, unnest
from tradepanel.products.families import build_product_families
from tradepanel.schema import STUDY_YEARS
from tradepanel.storage.datasets import publish, read_dataset
from tradepanel.storage.scratch import scratch_path
from tradepanel.tables import Tables
from tradepanel.tariffs import (
    comparison,
    deliveries,
    duplicates,
    panel,
    quality,
    series,
    sketches,
    summaries,
)


def clean_tariffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trimmed, typed tariff lines from 2002 on, with the reporter parsed from the file name."""
    return Tables(spark, data_dir).cleaned


def tariff_point_lookup(
    spark: SparkSession, data_dir: str, reporter: str = "784", product: str = "010310"
) -> DataFrame:
    """Look up raw lines by numeric reporter code and product code, using exact string matching."""
    predicate = (F.col("reporter_iso_n") == reporter) & (
        F.col("product_code") == product
    )
    return Tables(spark, data_dir).lines.where(predicate)


def first_tariff_rows(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Preview the first ``n`` cleaned lines, ordered by file path and line number."""
    sort_cols = ["file_path", "line_no"]
    output_cols = [
        *sort_cols,
        "reporter_iso3",
        "year",
        "nomen_code",
        "product_code",
        "simple_average",
    ]
    return first_n_rows(
        Tables(spark, data_dir).cleaned.select(output_cols), sort_cols, n
    )


def first_row_per_tariff_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest delivered record for each year, reporter and product."""
    return deliveries.get_first_delivered_records(Tables(spark, data_dir).cleaned)


def tariff_delivery_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products added, removed or changed by each schedule's latest delivery."""
    return deliveries.diff_latest_delivery(Tables(spark, data_dir).cleaned)


def hs_revisions_in_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the HS revisions in the data and whether the panel supports each one."""
    return quality.summarize_revision_usage(Tables(spark, data_dir).cleaned)


def tariff_parse_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing and unparseable raw values in each numeric column."""
    return quality.profile_numeric_fields(Tables(spark, data_dir).lines)


def tariff_row_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the dropped, passed-through, mapped and unmatched lines in each file."""
    tables = Tables(spark, data_dir)
    return quality.reconcile_row_counts(tables.parsed, tables.concordance)


def unmatched_product_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the product codes with no HS 2012 mapping."""
    tables = Tables(spark, data_dir)
    return quality.find_unmatched_products(tables.cleaned, tables.concordance)


def tariff_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the years for which a trading country has no tariff schedule."""
    tables = Tables(spark, data_dir)
    return quality.find_coverage_gaps(tables.restated, reporter_universe(tables))


def harmonize_by_revision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the panel, keeping each row's source revision and product code."""
    tables = Tables(spark, data_dir)
    return panel.build_panel_with_lineage(tables.cleaned, tables.concordance)


def tariff_panel_hs07(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the tariff panel in HS 2007 codes."""
    tables = Tables(spark, data_dir)
    return panel.tariff_panel(tables.cleaned, tables.concordance, target="H3")


def sorted_tariff_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add row numbers to the panel, ordered by year, reporter and the remaining columns."""
    panel_df = Tables(spark, data_dir).tariff_panel
    return number_rows(panel_df, panel_df.columns)


def duplicate_panel_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate panel keys from 2002 to 2020, caused by merged codes or revised deliveries."""
    study_period_df = Tables(spark, data_dir).tariff_panel.where(
        F.col("year").between(*STUDY_YEARS)
    )
    return find_duplicate_keys(study_period_df, panel.PANEL_KEY)


def explain_duplicate_keys(
    spark: SparkSession,
    data_dir: str,
    reporter: str | None = None,
    revision: str | None = None,
    source_code: str | None = None,
    target_code: str | None = None,
    lines_path: str | None = None,
) -> DataFrame:
    """Classify each duplicate key by cause: merged codes, a redelivery or a conflict within a file.

    The matching raw lines are published to ``lines_path``, which defaults to a scratch path.
    """
    tables = Tables(spark, data_dir)
    # Safe to broadcast: the concordance has a few thousand codes per revision at any input size.
    tables.concordance = F.broadcast(tables.concordance)
    study_period_df = tables.restated.where(F.col("year").between(*STUDY_YEARS))
    lines_df = duplicates.materialize_duplicate_key_lines(
        study_period_df, reporter, revision, source_code, target_code
    )
    raw_study_period_df = tables.lines.where(
        to_int(F.col("year")).between(*STUDY_YEARS)
    )
    publish(
        duplicates.raw_lines(lines_df, raw_study_period_df),
        lines_path or scratch_path(spark, "lines"),
    )
    return duplicates.explain(lines_df)


def tariff_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """One rate per year, reporter and HS 2012 product."""
    return Tables(spark, data_dir).rates


def nest_tariff_schedules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize each schedule as one row with a nested array, then summarize it."""
    return summaries.summarize_nested_schedules(
        _materialize_nested_schedules(spark, data_dir)
    )


def unnest_tariff_schedules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the nested schedules, then explode them to one row per product."""
    return unnest(_materialize_nested_schedules(spark, data_dir), position="position")


def tariff_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average rates by heading, by chapter and over all products."""
    return summaries.rollup_rates(Tables(spark, data_dir).rates)


def reporter_tariff_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reporter's yearly mean and median rate, duty-free share and tariff peak share."""
    return summaries.build_reporter_profile(Tables(spark, data_dir).rates)


def top_tariff_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten products with the highest maximum rate for each reporter and year."""
    return summaries.get_top_tariff_peaks(Tables(spark, data_dir).restated)


def tariff_by_product_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean rates per product family, which are comparable across revisions."""
    tables = Tables(spark, data_dir)
    return summaries.average_rates_by_family(
        tables.cleaned, build_product_families(tables.concordance)
    )


def tariff_year_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all year-over-year tariff cuts and increases."""
    return series.compute_year_over_year_changes(Tables(spark, data_dir).rates)


def tariff_rates_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rates through 2020, with missing years forward-filled."""
    return series.fill_missing_years(Tables(spark, data_dir).rates)


def tariff_rate_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods in which a product's rate was unchanged."""
    return series.build_rate_spells(Tables(spark, data_dir).rates)


def tariff_rate_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers in the yearly rate series of each reporter and product."""
    return series.find_rate_outliers(Tables(spark, data_dir).rates)


def approx_tariff_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct reporter and product combinations."""
    return sketches.approx_coverage(Tables(spark, data_dir).cleaned)


def approx_rate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rate percentiles for each year."""
    return sketches.approx_quantiles(Tables(spark, data_dir).tariff_panel)


def approx_frequent_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which rates occur in at least 1% of lines."""
    return sketches.approx_frequent_rates(Tables(spark, data_dir).cleaned)


def similar_tariff_schedules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reporter pairs with near-duplicate schedules in the same year."""
    return comparison.find_similar_schedules(Tables(spark, data_dir).restated)


def partner_tariff_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gap between treaty partners' external tariffs."""
    tables = Tables(spark, data_dir)
    return comparison.compute_partner_tariff_gaps(tables.rates, tables.pairs)


def customs_unions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of treaty partners with a common external tariff in each year."""
    return comparison.detect_customs_unions(partner_tariff_gaps(spark, data_dir))


def _materialize_nested_schedules(spark: SparkSession, data_dir: str) -> DataFrame:
    path = scratch_path(spark, "nested-schedules")
    publish(summaries.nested_schedules(Tables(spark, data_dir).rates), path)
    return read_dataset(spark, path)
