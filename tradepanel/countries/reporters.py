"""Audits of the countries that report tariffs. Audits list findings and never remove rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradepanel.functions.codes import fix_legacy_iso
from tradepanel.operators.columns import move_to_front
from tradepanel.operators.joins import anti_join
from tradepanel.schema import STUDY_YEARS
from tradepanel.sources.inputs import Inputs

CODE_LIST_CHECK = "country_codes"
TRADE_CHECK = "trade_reporters"


def country_code_dimension(country_codes: DataFrame) -> DataFrame:
    """Return numeric country codes with their three-letter codes, lowercased but not trimmed."""
    iso = F.lower("iso3_digit_alpha").alias("iso3_digit_alpha")
    return country_codes.select("country_code", iso)


def reporter_universe(
    inputs: Inputs,
    years: tuple[int, int] = STUDY_YEARS,
    flow: str = "export",
    level: int = 0,
) -> DataFrame:
    """Return the distinct (``reporter_code``, ``reporter_iso``) reporting ``flow`` in ``years``.

    If the trade dataset is partitioned, partitions are pruned by level, flow and year.
    """
    trade_df = inputs.table("trade_flows", aggregate_level=level, trade_flow=flow)
    in_period_df = trade_df.where(F.col("year").between(*years))
    return in_period_df.select("reporter_code", "reporter_iso").distinct()


def known_reporters(inputs: Inputs) -> DataFrame:
    """Return the valid codes for each audit check as (``check_name``, ``reporter_iso3``)."""
    reference_df = country_code_dimension(inputs.table("country_codes"))
    return (
        reference_df.select(F.lit(CODE_LIST_CHECK), "iso3_digit_alpha")
        .union(reporter_universe(inputs).select(F.lit(TRADE_CHECK), "reporter_iso"))
        .toDF("check_name", "reporter_iso3")
    )


def audit_reporters(cleaned_df: DataFrame, known_df: DataFrame) -> DataFrame:
    """Find reporters in the cleaned tariffs that are missing from the code list or trade data.

    Legacy codes are checked before remapping, so ``rom`` appears here and ``rou`` in the panel.
    """
    return find_failed_checks(cleaned_df.select("reporter_iso3").distinct(), known_df)


def find_failed_checks(reporters_df: DataFrame, known_df: DataFrame) -> DataFrame:
    """Return each row of ``reporters_df`` once per check that its ``reporter_iso3`` fails."""
    checks_df = reporters_df.withColumn(
        "check_name", F.explode(F.lit([CODE_LIST_CHECK, TRADE_CHECK]))
    )
    return move_to_front(
        anti_join(checks_df, known_df, ["check_name", "reporter_iso3"]), "check_name"
    )


def find_code_mismatches(cleaned_df: DataFrame, country_codes: DataFrame) -> DataFrame:
    """Find numeric reporter codes that the code list does not map to the file name's reporter."""
    reference_df = country_code_dimension(country_codes).toDF(
        "reporter_iso_n", "reporter_iso"
    )
    observed_df = (
        cleaned_df.groupBy(
            fix_legacy_iso(F.col("reporter_iso3")).alias("reporter_iso"),
            "reporter_iso_n",
        )
        .agg(
            F.count("reporter_iso_n").alias("n_rows"),
            F.count_distinct("file_path").alias("n_files"),
        )
        .where(F.col("n_rows") > 0)
    )
    iso_by_code_df = reference_df.groupBy("reporter_iso_n").agg(
        F.min("reporter_iso").alias("listed_iso")
    )
    return (
        observed_df.join(reference_df, ["reporter_iso", "reporter_iso_n"], "left_anti")
        .join(iso_by_code_df, "reporter_iso_n", "left")
        .select("reporter_iso", "reporter_iso_n", "listed_iso", "n_rows", "n_files")
    )
