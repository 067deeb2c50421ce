"""Read and write steps. Write steps output to a scratch directory and read the result back."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradepanel.functions.text import base_name
from tradepanel.sources.inputs import INPUT_TABLES, Inputs
from tradepanel.sources.queries import scan_tariff_csv_files
from tradepanel.storage.datasets import (
    PartitionSpec,
    publish,
    publish_if_absent,
    read_dataset,
)
from tradepanel.storage.scratch import scratch_path
from tradepanel.tables import Tables


def scan_with_filename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the CSV records and add their source file name."""
    records_df = scan_tariff_csv_files(spark, data_dir)
    return records_df.withColumn("file_name", base_name(F.col("file_path")))


def scan_dimension(
    spark: SparkSession, data_dir: str, name: str = "treaty_dyads"
) -> DataFrame:
    """Read an input table's declared columns, validated and cast to their declared types."""
    return Inputs(spark, data_dir).table(name).select(*INPUT_TABLES[name])


def write_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the treaty panel through Hive-style partitions such as ``year=2002/``."""
    path = scratch_path(spark, "treaties")
    publish(Tables(spark, data_dir).treaty_panel, path, PartitionSpec(["year"]))
    return read_dataset(spark, path)


def write_value_dirs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the cleaned tariffs through ``2002/H1/`` partitions, including null revisions."""
    path = scratch_path(spark, "cleaned")
    partition_spec = PartitionSpec(["year", "nomen_code"], value_only=True)
    publish(Tables(spark, data_dir).cleaned, path, partition_spec)
    return read_dataset(spark, path)


def write_if_absent(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Publish the treaty panel to ``path`` unless it is already complete, then read it back."""
    path = path or scratch_path(spark, "treaties")
    publish_if_absent(
        spark,
        lambda: Tables(spark, data_dir).treaty_panel,
        path,
        PartitionSpec(["year"]),
    )
    return read_dataset(spark, path)


def parquet_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the tariff panel through an unpartitioned Parquet dataset."""
    path = scratch_path(spark, "tariffs")
    publish(Tables(spark, data_dir).tariff_panel, path)
    return read_dataset(spark, path)
