"""Republish a tariff panel with Hive-style ``key=value`` partition directories."""

from pyspark.sql import SparkSession

from tradepanel.schema import SCHEDULE_KEY, STUDY_YEARS
from tradepanel.storage.datasets import PartitionSpec, is_managed, publish, read_dataset
from tradepanel.storage.value_folders import read_value_folders


def convert_panel_folders(
    spark: SparkSession,
    source_path: str,
    target_path: str,
    years: tuple[int, int] = STUDY_YEARS,
) -> None:
    """Copy a year range of a panel from ``2002/usa/`` to ``year=2002/reporter_iso=usa/`` layout.

    The source may have been written by another tool. Partitions outside ``years`` are not read.
    """
    selected_years = range(years[0], years[1] + 1)
    if is_managed(spark, source_path):
        df = read_dataset(spark, source_path, only=selected_years)
    else:
        df = read_value_folders(
            spark, source_path, "year int, reporter_iso string", only=selected_years
        )
    publish(df, target_path, PartitionSpec(SCHEDULE_KEY))
