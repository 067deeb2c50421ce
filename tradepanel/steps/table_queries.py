"""Table-level steps: select, filter, join, reshape and sort."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tradepanel.countries import reporters
from tradepanel.functions.codes import fix_legacy_iso
from tradepanel.functions.text import text_or_null
from tradepanel.operators import columns, joins, ordering, reshape
from tradepanel.products.crosswalk import PRODUCT_KEY, hs_crosswalk, map_product_codes
from tradepanel.schema import (
    FIRST_YEAR,
    PANEL_REVISION,
    PROVENANCE_COLUMNS,
    REVISION_COLUMNS,
    REVISIONS,
)
from tradepanel.sources.queries import scan_tariff_csv_files
from tradepanel.tables import Tables
from tradepanel.tariffs.series import SERIES_KEY
from tradepanel.treaties.panel import TREATY_FLAG_COLUMN, PANEL_COLUMNS, COUNTRY_COLUMNS


def select_alias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the four panel columns from the treaty records."""
    return Tables(spark, data_dir).dyads.select(
        "year", *COUNTRY_COLUMNS, F.col(TREATY_FLAG_COLUMN).alias("rta")
    )


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the provenance columns and numeric reporter code from the cleaned tariffs."""
    return Tables(spark, data_dir).cleaned.drop(*PROVENANCE_COLUMNS, "reporter_iso_n")


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the HS 2012 tariffs with current reporter codes and the panel's column names."""
    harmonized_df = map_product_codes(
        drop_columns(spark, data_dir), Tables(spark, data_dir).concordance
    )
    recoded_df = harmonized_df.withColumn(
        "reporter_iso3", fix_legacy_iso(F.col("reporter_iso3"))
    )
    return recoded_df.drop(*PRODUCT_KEY).withColumnsRenamed(
        {"reporter_iso3": "reporter_iso"}
    )


def move_to_front(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reorder the tariff line columns so that year, reporter and product come first."""
    lines_df = Tables(spark, data_dir).lines
    return columns.move_to_front(lines_df, "year", "reporter_iso_n", "product_code")


def select_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the contiguous range of required columns from the tariff lines."""
    return columns.select_range(
        Tables(spark, data_dir).lines, "nomen_code", "total_no_of_lines"
    )


def map_columns_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim the string fields of the tariff lines and convert missing-value markers to null."""
    lines_df = Tables(spark, data_dir).lines
    return columns.map_columns_by_type(
        lines_df, StringType, text_or_null, skip=PROVENANCE_COLUMNS
    )


def filter_min_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the treaty records from the panel's first year onward."""
    return Tables(spark, data_dir).dyads.where(F.col("year") >= FIRST_YEAR)


def filter_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the trade flows to total exports, the input to the reporter audit."""
    return Tables(spark, data_dir).table(
        "trade_flows", aggregate_level=0, trade_flow="export"
    )


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop treaty records with a null year, country name or treaty flag."""
    return select_alias(spark, data_dir).dropna()


def natural_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the treaty records to the country register on ``country1``."""
    register_df = Tables(spark, data_dir).table("country_names")
    country1_lookup_df = register_df.withColumnRenamed(
        "country_name_english", "country1"
    )
    return joins.natural_left_join(select_alias(spark, data_dir), country1_lookup_df)


def role_lookup_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the register code for both countries in each treaty record, without aliases."""
    lookup = Tables(spark, data_dir).lookup
    with_code1_df = lookup.with_register_code(
        select_alias(spark, data_dir), "country1", "code1"
    )
    return lookup.with_register_code(with_code1_df, "country2", "code2")


def resolve_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve ``country1`` in each treaty record to its final code, or null if unmatched."""
    lookup = Tables(spark, data_dir).lookup
    return lookup.resolve(select_alias(spark, data_dir), "country1", "code1")


def crosswalk_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the cleaned tariffs to the crosswalk, giving one row per matching HS 2012 code."""
    tables = Tables(spark, data_dir)
    return joins.natural_left_join(tables.cleaned, hs_crosswalk(tables.concordance))


def harmonize_hs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the cleaned tariffs to HS 2012 codes and deduplicate, keeping source reporter codes."""
    harmonized_df = map_product_codes(
        drop_columns(spark, data_dir), Tables(spark, data_dir).concordance
    )
    return harmonized_df.drop(*PRODUCT_KEY).distinct()


def apply_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the tariffs to HS 2012 codes using a separate transformation for each revision."""
    concordance_df = Tables(spark, data_dir).concordance

    def harmonize_revision(revision: str, df: DataFrame) -> DataFrame:
        if revision == PANEL_REVISION:
            return df.withColumn("commodity_code", F.col("product_code"))
        codes_df = concordance_df.select(
            REVISION_COLUMNS[revision], REVISION_COLUMNS[PANEL_REVISION]
        )
        crosswalk_df = codes_df.toDF("product_code", "commodity_code").distinct()
        return joins.natural_left_join(df, crosswalk_df)

    harmonized_df = reshape.apply_by_key(
        drop_columns(spark, data_dir), "nomen_code", REVISIONS, harmonize_revision
    )
    return harmonized_df.drop(*PRODUCT_KEY).distinct()


def country_code_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dimension table mapping numeric country codes to lowercase ISO3 codes."""
    return reporters.country_code_dimension(
        Tables(spark, data_dir).table("country_codes")
    )


def anti_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned tariffs whose reporter is missing from the country code dimension."""
    tables = Tables(spark, data_dir)
    country_codes_df = reporters.country_code_dimension(tables.table("country_codes"))
    known_reporters_df = country_codes_df.withColumnRenamed(
        "iso3_digit_alpha", "reporter_iso3"
    )
    return joins.anti_join(tables.cleaned, known_reporters_df, ["reporter_iso3"])


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the trade flows."""
    return Tables(spark, data_dir).trade.distinct()


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct reporter codes checked by the audit."""
    return Tables(spark, data_dir).cleaned.select("reporter_iso3").distinct()


def nest_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nest the rates by reporter and product, and return each group's year count and year list."""
    years = F.array_join(F.col("data.year").cast("array<string>"), ",")
    nested_df = _build_nested_series(spark, data_dir)
    return nested_df.select(
        *SERIES_KEY, F.size("data").alias("n_years"), years.alias("years")
    )


def unnest_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nest the rates by reporter and product, then explode them back into rows."""
    return reshape.unnest(_build_nested_series(spark, data_dir))


def unpivot_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the treaty records to one row per country column, keeping null names."""
    treaties_df = select_alias(spark, data_dir)
    return treaties_df.unpivot(
        ["year", "rta"], list(COUNTRY_COLUMNS), "side", "country_name"
    )


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (year, country pair) keys in the treaty panel."""
    return reshape.find_duplicate_keys(
        Tables(spark, data_dir).treaty_panel, ["year", *COUNTRY_COLUMNS]
    )


def first_row_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest recorded treaty status for each year and ordered country pair."""
    treaties_df = Tables(spark, data_dir).dated_treaty_panel
    order_cols = ["recorded_at", "rta"]
    return ordering.first_row_per_key(
        treaties_df, ["year", *COUNTRY_COLUMNS], order_cols, rebalance=True
    )


def sort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add row numbers to the treaty records, ordered by year and country names with nulls last."""
    return ordering.number_rows(
        select_alias(spark, data_dir), PANEL_COLUMNS, has_copies=True
    )


def first_n_rows(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return the first ``n`` rows of the sorted treaty panel."""
    return ordering.first_n_rows(Tables(spark, data_dir).treaty_panel, PANEL_COLUMNS, n)


def union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the loaded tariff lines with the CSV records, which lack line numbers and timestamps."""
    lines_df = Tables(spark, data_dir).lines
    return reshape.union_by_name([lines_df, scan_tariff_csv_files(spark, data_dir)])


def union_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct countries that report trade or tariffs."""
    tables = Tables(spark, data_dir)
    reporter_dfs = (df.select("reporter_iso") for df in (tables.trade, tables.restated))
    return reshape.union_by_name(reporter_dfs).distinct()


def _build_nested_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return reshape.nest(
        Tables(spark, data_dir).rates.select(*SERIES_KEY, "year", "rate"), SERIES_KEY
    )
