"""Reports on country names and reporter codes, built from the tables in an input directory."""

from pyspark.sql import DataFrame, SparkSession

from tradepanel.countries import names, reporters, upkeep
from tradepanel.tables import Tables


def resolve_country_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the code and match type of each country name in the treaty records."""
    tables = Tables(spark, data_dir)
    return names.resolve_names(tables.dyads, tables.lookup)


def unresolved_country_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unresolved country names with their occurrence counts."""
    tables = Tables(spark, data_dir)
    return upkeep.find_unresolved_names(tables.dyads, tables.lookup)


def suggest_country_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest known name for each unresolved name, within edit distance 2."""
    tables = Tables(spark, data_dir)
    return upkeep.suggest_aliases(tables.dyads, tables.lookup)


def country_lookup_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lookup entries that would duplicate, drop or miscode treaty records."""
    return upkeep.validate_lookup(Tables(spark, data_dir).lookup)


def reporter_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the countries that reported total exports between 2002 and 2020."""
    return reporters.reporter_universe(Tables(spark, data_dir))


def reporter_code_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find numeric reporter codes that do not match the reporter in the file name."""
    tables = Tables(spark, data_dir)
    return reporters.find_code_mismatches(tables.cleaned, tables.table("country_codes"))
