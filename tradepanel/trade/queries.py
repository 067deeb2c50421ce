"""Trade queries over the tables in an input directory."""

from pyspark.sql import DataFrame, SparkSession

from tradepanel.tables import Tables
from tradepanel.trade import deflection, flows, margins, policy


def imports_hs12(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product-level imports converted to HS 2012 codes, preserving total value."""
    return Tables(spark, data_dir).imports


def gravity_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product-level imports with their treaty status and tariff."""
    return Tables(spark, data_dir).gravity


def trade_weighted_tariffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import-weighted tariffs per country, with the share of imports covered by treaties."""
    return policy.compute_trade_weighted_tariffs(Tables(spark, data_dir).gravity)


def bilateral_trade_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total trade between two countries, with their treaty status."""
    return Tables(spark, data_dir).bilateral


def mirror_trade_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discrepancies between each importer's reported imports and its partners' reported exports."""
    return flows.compute_mirror_gaps(Tables(spark, data_dir).totals)


def treaty_event_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean log change in trade in the five years before and after an agreement starts."""
    tables = Tables(spark, data_dir)
    return policy.run_event_study(tables.totals, tables.pairs)


def trade_growth_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pair's yearly import growth, split into new, dropped and continuing products."""
    tables = Tables(spark, data_dir)
    return margins.compute_growth_margins(tables.imports, tables.pairs)


def trade_deflection_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tariffs that could be avoided by routing goods through a lower-tariff treaty partner."""
    tables = Tables(spark, data_dir)
    return deflection.find_deflection_routes(tables.rates, tables.pairs, tables.imports)
