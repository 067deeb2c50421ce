"""Queries for inspecting the raw downloads in an input directory."""

from pyspark.sql import DataFrame, SparkSession

from tradepanel.sources import csv_files
from tradepanel.sources.inputs import Inputs


def scan_tariff_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all tariff CSV records as strings, aligned by header name, with their source path."""
    return csv_files.scan_csv_files(Inputs(spark, data_dir).table("tariff_files"))


def csv_header_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report CSV schema drift: each header layout with its missing and extra columns."""
    return csv_files.summarize_header_layouts(
        Inputs(spark, data_dir).table("tariff_files")
    )
