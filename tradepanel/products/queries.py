"""Queries over the product concordance in an input directory."""

from pyspark.sql import DataFrame, SparkSession

from tradepanel.operators.columns import filter_by_values
from tradepanel.products import crosswalk, families
from tradepanel.sources.inputs import Inputs


def hs_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lookup table from every other revision's codes to HS 2012."""
    return crosswalk.hs_crosswalk(_concordance(spark, data_dir))


def crosswalk_sources(
    spark: SparkSession,
    data_dir: str,
    revision: str | None = None,
    target_code: str | None = None,
) -> DataFrame:
    """Return the codes of each revision that merge into one HS 2012 code.

    If ``target_code`` is given, it is returned even when only one source code maps to it.
    """
    concordance = _concordance(spark, data_dir)
    merged_codes = crosswalk.find_merged_codes(
        concordance, min_sources=1 if target_code else 2
    )
    return filter_by_values(
        merged_codes, {"nomen_code": revision, crosswalk.target_column(): target_code}
    )


def crosswalk_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each mapping to HS 2012 as one-to-one, split, merge or many-to-many."""
    return crosswalk.classify_link_cardinality(_concordance(spark, data_dir))


def hs_product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the codes of all six revisions into families closed under splits and merges."""
    return families.build_product_families(_concordance(spark, data_dir))


def _concordance(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).table("hs_concordance")
