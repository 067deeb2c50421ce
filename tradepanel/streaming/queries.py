"""Run each streaming job over all data in an input directory, from a fresh checkpoint."""

from pyspark.sql import DataFrame, SparkSession

from tradepanel.sources.inputs import Inputs
from tradepanel.storage.scratch import scratch_path
from tradepanel.streaming import loading, monitors
from tradepanel.streaming.job import StreamingJob


def stream_tariff_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the tariff panel incrementally from a stream of tariff lines."""
    return _run_available_now(loading.TariffPanelStream, spark, data_dir)


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each CSV file exactly once and return the ledger of processed files."""
    return _run_available_now(loading.CsvIngestStream, spark, data_dir)


def stream_treaty_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current treaty status of each ordered country pair."""
    return _run_available_now(monitors.TreatyStatusStream, spark, data_dir)


def stream_reporter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unknown reporter codes with their first and last arrival times."""
    return _run_available_now(monitors.ReporterAuditStream, spark, data_dir)


def stream_delivery_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tariff line counts and data quality metrics by date received."""
    return _run_available_now(monitors.DeliveryMonitorStream, spark, data_dir)


def stream_rate_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rates that were revised by a later delivery."""
    return _run_available_now(monitors.RateRevisionStream, spark, data_dir)


def _run_available_now(
    job_class: type[StreamingJob], spark: SparkSession, data_dir: str
) -> DataFrame:
    return job_class(Inputs(spark, data_dir), scratch_path(spark, "stream")).catch_up()
