"""Queries that run a job on an input directory, publish to scratch and read the result back."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradepanel.plans import conversion
from tradepanel.plans.full_build import build_all
from tradepanel.plans.treaty_job import run_treaty_job
from tradepanel.schema import SCHEDULE_KEY
from tradepanel.sources.inputs import Inputs
from tradepanel.storage.datasets import publish, read_dataset
from tradepanel.storage.scratch import scratch_path
from tradepanel.tables import Tables
from tradepanel.tariffs.cleaning import union_distinct_sources
from tradepanel.tariffs.quality import explode_rule_failures


def treaty_panel_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the treaty panel unpartitioned, overwrite it with its own contents and reload it."""
    path = scratch_path(spark, "treaty-table")
    publish(Tables(spark, data_dir).treaty_panel, path)
    publish(read_dataset(spark, path), path)
    return read_dataset(spark, path)
