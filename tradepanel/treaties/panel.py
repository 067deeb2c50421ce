"""The treaty panel: which country pairs had a trade agreement in force in each year."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradepanel.countries.names import CountryLookup
from tradepanel.countries.reporters import find_failed_checks
from tradepanel.operators.joins import natural_left_join
from tradepanel.schema import FIRST_YEAR

COUNTRY_COLUMNS = ("country1", "country2")
PANEL_COLUMNS = ("year", *COUNTRY_COLUMNS, "rta")
TREATY_FLAG_COLUMN = "at_least_one_valid_treaty"


def treaty_panel(
    dyads: DataFrame,
    lookup: CountryLookup,
    first_year: int = FIRST_YEAR,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return records from ``first_year`` on, with names resolved to codes and the flag as ``rta``.

    Records missing the year, the treaty flag or either country code are dropped. Rows are neither
    symmetrized nor deduplicated. ``keep`` lists additional input columns to pass through.
    """
    records = dyads.select(
        "year", *COUNTRY_COLUMNS, F.col(TREATY_FLAG_COLUMN).alias("rta"), *keep
    )
    records = records.where((F.col("year") >= first_year) & F.col("rta").isNotNull())
    for country_col in COUNTRY_COLUMNS:
        records = lookup.resolve(records, name=country_col, code=country_col)
    return records.dropna(subset=list(COUNTRY_COLUMNS))


def build_timestamped_panel(
    dyads: DataFrame, lookup: CountryLookup, first_year: int = FIRST_YEAR
) -> DataFrame:
    """Build the panel with ``recorded_at``, which distinguishes corrections from older records."""
    return treaty_panel(dyads, lookup, first_year, keep=["recorded_at"])


def reconcile_row_counts(
    dyads: DataFrame, lookup: CountryLookup, first_year: int = FIRST_YEAR
) -> DataFrame:
    """Count input records and the resulting panel rows per year and outcome.

    Join fan-out is derived from the number of register entries per name, without building the panel.
    """
    entry_counts = lookup.register.groupBy("country_name_english").agg(
        F.count("*").alias("n_entries"), F.count("country_iso").alias("n_coded")
    )
    n_codes = F.when(
        F.col("alias_code").isNotNull(), F.coalesce("n_entries", F.lit(1))
    ).otherwise(F.coalesce("n_coded", F.lit(0)))
    records = dyads.select(
        "year", *COUNTRY_COLUMNS, TREATY_FLAG_COLUMN, F.lit(1).alias("n_rows")
    )
    for country_col in COUNTRY_COLUMNS:
        joined = natural_left_join(
            lookup.with_alias_code(records, country_col, "alias_code"),
            entry_counts.withColumnRenamed("country_name_english", country_col),
        )
        records = joined.withColumn("n_rows", F.col("n_rows") * n_codes).select(
            records.columns
        )
    outcome = (
        F.when(F.col("year").isNull(), "no_year")
        .when(F.col("year") < first_year, "early_year")
        .when(F.col(TREATY_FLAG_COLUMN).isNull(), "no_flag")
        .when(F.col("n_rows") == 0, "unresolved")
        .otherwise("kept")
    )
    n_panel_rows = F.when(F.col("outcome") == "kept", F.col("n_rows")).otherwise(0)
    return (
        records.withColumn("outcome", outcome)
        .groupBy("year", "outcome")
        .agg(
            F.count("*").alias("n_input_rows"),
            F.sum(n_panel_rows).alias("n_panel_rows"),
        )
    )


def audit_countries(panel: DataFrame, known_reporters: DataFrame) -> DataFrame:
    """Return the panel's country codes that fail a reporter audit check, with ``n_mentions``.

    These codes, often caused by an incorrect alias, do not join to any trade records, so the
    affected flows appear to have no agreement.
    """
    mentions = panel.select(F.explode(F.array(*COUNTRY_COLUMNS)).alias("reporter_iso3"))
    mention_counts = mentions.groupBy("reporter_iso3").agg(
        F.count("*").alias("n_mentions")
    )
    return find_failed_checks(mention_counts, known_reporters).withColumnRenamed(
        "reporter_iso3", "country_iso"
    )
