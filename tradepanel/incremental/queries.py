"""Backfills of the stored tables from the full input tables, batched by arrival time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradepanel.incremental.repair import RepairableTreatyPanel
from tradepanel.incremental.tariffs import CurrentPanel, RateHistory
from tradepanel.incremental.treaties import CurrentTreatyPanel
from tradepanel.storage.scratch import scratch_path
from tradepanel.tables import Tables

BATCH_CUTOFFS = ("2015-01-01",)


def split_into_batches(
    df: DataFrame, timestamp_column: str, cutoffs: Sequence[str] = BATCH_CUTOFFS
) -> list[DataFrame]:
    """Split a DataFrame at ascending UTC cutoffs; a row at a cutoff goes to the later batch."""
    batches = []
    for cutoff in cutoffs:
        is_before_cutoff = F.col(timestamp_column) < F.lit(cutoff).cast("timestamp_ntz")
        batches.append(df.where(is_before_cutoff))
        df = df.where(~is_before_cutoff)
    return [*batches, df]


def tariff_panel_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return the tariff panel, where a newer delivery replaces a whole schedule."""
    tables = Tables(spark, data_dir)
    panel = CurrentPanel(
        spark, scratch_path(spark, "current-tariffs"), tables.concordance
    )
    for batch in split_into_batches(tables.cleaned, "received_at"):
        panel.load(batch)
    return panel.read().drop("received_at")


def treaty_panel_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return the treaty panel, with one current row per ordered pair and year."""
    tables = Tables(spark, data_dir)
    panel = CurrentTreatyPanel(
        spark, scratch_path(spark, "current-treaties"), tables.lookup
    )
    for batch in split_into_batches(tables.dyads, "recorded_at"):
        panel.load(batch)
    return panel.read()


def tariff_rate_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return every rate's version history, used to reproduce earlier results."""
    history = RateHistory(spark, scratch_path(spark, "rate-history"))
    for batch in split_into_batches(Tables(spark, data_dir).cleaned, "received_at"):
        history.load(batch)
    return history.read()


def treaty_panel_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the treaty panel, add aliases for misspelt country names and return the result."""
    tables = Tables(spark, data_dir)
    panel = RepairableTreatyPanel(
        spark, scratch_path(spark, "repaired-treaties"), tables.lookup
    )
    panel.build(tables.dyads)
    panel.repair_misspellings(tables.dyads)
    return panel.read()
