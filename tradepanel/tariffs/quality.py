"""Data quality checks for the tariff job: parse failures, dropped lines and inconsistent measures."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradepanel.functions.text import text_or_null
from tradepanel.operators.joins import natural_left_join
from tradepanel.products.crosswalk import PRODUCT_KEY, count_product_links
from tradepanel.schema import (
    FIRST_YEAR,
    MEASURES,
    PANEL_REVISION,
    REVISIONS,
    STUDY_YEARS,
)
from tradepanel.tariffs.cleaning import NUMBER_PARSERS

# Source averages have two decimal places; the extra 1e-6 allows for floating-point error.
AVERAGE_TOLERANCE = 0.010001


def has_known_revision() -> Column:
    """Return whether ``nomen_code`` is a supported revision, treating null as false."""
    return F.coalesce(F.col("nomen_code").isin(*REVISIONS), F.lit(False))


def summarize_revision_usage(cleaned_df: DataFrame) -> DataFrame:
    """Summarize the usage of each revision in the data and flag whether the panel supports it."""
    return cleaned_df.groupBy("nomen_code").agg(
        has_known_revision().alias("supported"),
        F.count("*").alias("n_rows"),
        F.count_distinct("reporter_iso3").alias("n_reporters"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )


def profile_numeric_fields(raw_df: DataFrame) -> DataFrame:
    """Count the missing, invalid and valid raw values of each numeric field in a single scan."""
    parsed_df = raw_df.select(
        *(
            parse(F.col(name)).cast("double").alias(name)
            for name, parse in NUMBER_PARSERS.items()
        ),
        *(
            text_or_null(F.col(name)).isNull().alias(f"no_{name}")
            for name in NUMBER_PARSERS
        ),
    )
    profiles = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count_if(f"no_{name}").alias("n_missing"),
            (F.count("*") - F.count_if(f"no_{name}") - F.count(name)).alias(
                "n_invalid"
            ),
            F.count(name).alias("n_valid"),
            F.min(name).alias("min_value"),
            F.max(name).alias("max_value"),
        )
        for name in NUMBER_PARSERS
    ]
    return parsed_df.agg(F.array(*profiles).alias("profiles")).select(
        F.inline("profiles")
    )


def reconcile_row_counts(
    parsed_df: DataFrame, concordance_df: DataFrame, first_year: int = FIRST_YEAR
) -> DataFrame:
    """Count input rows and output rows (before deduplication) by file and outcome."""
    lines_df = natural_left_join(parsed_df, count_product_links(concordance_df))
    outcome = (
        F.when(F.col("year").isNull(), "no_year")
        .when(F.col("year") < first_year, "early_year")
        .when(~has_known_revision(), "unknown_revision")
        .when(F.col("nomen_code") == PANEL_REVISION, "passed")
        .when(F.col("n_links").isNotNull(), "mapped")
        .otherwise("unmatched")
    )
    output_row_count = (
        F.when(F.col("outcome") == "mapped", F.col("n_links"))
        .when(F.col("outcome").isin("passed", "unmatched"), 1)
        .otherwise(0)
    )
    return (
        lines_df.withColumn("outcome", outcome)
        .groupBy("file_path", "outcome")
        .agg(
            F.count("*").alias("n_input_rows"),
            F.sum(output_row_count).alias("n_expanded_rows"),
        )
    )


def find_unmatched_products(
    cleaned_df: DataFrame, concordance_df: DataFrame
) -> DataFrame:
    """Find product codes with no mapping to the panel revision and summarize the affected rows."""
    source_revisions = [
        revision for revision in REVISIONS if revision != PANEL_REVISION
    ]
    lines_df = cleaned_df.where(F.col("nomen_code").isin(source_revisions))
    n_targets = F.col("n_targets")
    reason = F.when(n_targets.isNull(), "unlisted").when(n_targets == 0, "no_target")
    return (
        natural_left_join(lines_df, count_product_links(concordance_df))
        .withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .groupBy(*PRODUCT_KEY, "reason")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("file_path").alias("n_files"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
        )
    )


def with_failed_rules(cleaned_df: DataFrame) -> DataFrame:
    """Add ``failed_rules``, the consistency rules each row violates. Nulls are not violations."""
    min_rate = F.col("min_rate")
    mean_rate = F.col("simple_average")
    max_rate = F.col("max_rate")
    n_valid_lines = F.col("total_no_of_valid_lines")
    computed_mean = F.when(
        n_valid_lines > 0, F.try_divide("sum_of_rates", n_valid_lines)
    )
    failure_conditions = {
        "negative_measure": F.least(*MEASURES) < 0,
        "rate_order": (min_rate > mean_rate)
        | (min_rate > max_rate)
        | (mean_rate > max_rate),
        "average_mismatch": F.abs(mean_rate - computed_mean) > AVERAGE_TOLERANCE,
        "valid_lines": F.col("nbr_free_lines") + F.col("nbr_dutiable_lines")
        != n_valid_lines,
        "total_lines": n_valid_lines + F.col("nbr_na_lines")
        != F.col("total_no_of_lines"),
    }
    failed_rules = F.array(
        *(F.when(condition, rule) for rule, condition in failure_conditions.items())
    )
    return cleaned_df.withColumn("failed_rules", F.array_compact(failed_rules))


def explode_rule_failures(validated_df: DataFrame) -> DataFrame:
    """Return one row per line and failed rule, deduplicated across redeliveries."""
    rule = F.explode("failed_rules").alias("rule")
    return validated_df.select(
        "file_path", "line_no", rule, "year", "reporter_iso3", "product_code"
    ).distinct()


def find_coverage_gaps(
    panel_df: DataFrame, reporters_df: DataFrame, years: tuple[int, int] = STUDY_YEARS
) -> DataFrame:
    """Find the years in which a trading country has no schedule, with the nearest covered years."""
    coverage_df = panel_df.select("reporter_iso", "year").distinct()
    covered_years_df = coverage_df.groupBy("reporter_iso").agg(
        F.collect_list("year").alias("covered")
    )
    year = F.col("year")
    return (
        reporters_df.select("reporter_iso")
        .dropna()
        .distinct()
        .join(covered_years_df, "reporter_iso", "left")
        .withColumn("year", F.explode(F.sequence(*map(F.lit, years))))
        .where(F.col("covered").isNull() | ~F.array_contains("covered", year))
        .select(
            "reporter_iso",
            "year",
            F.array_max(F.filter("covered", lambda y: y < year)).alias("previous_year"),
            F.array_min(F.filter("covered", lambda y: y > year)).alias("next_year"),
        )
    )
