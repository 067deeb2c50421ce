"""Incremental loads of cleaned tariff lines into stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradepanel.operators.columns import columns_except
from tradepanel.products.crosswalk import PRODUCT_KEY
from tradepanel.schema import PROVENANCE_COLUMNS, REVISIONS, SCHEDULE_KEY
from tradepanel.storage.edition_table import VersionedTable
from tradepanel.storage.scratch import (
    materialize,
    materialize_with_count,
    temporary_scratch,
)
from tradepanel.storage.stored_table import DEFAULT_BUCKETS, StoredTable
from tradepanel.tariffs.cleaning import with_current_reporter
from tradepanel.tariffs.deliveries import (
    DELIVERY_KEY,
    filter_valid_rates,
    rate_observations,
    rate_versions,
)
from tradepanel.tariffs.panel import harmonize_codes, tariff_panel

_LINE_KEY = ("file_path", "line_no")


class CumulativePanel:
    """An append-only tariff panel covering all deliveries to date.

    The table is partitioned by year and bucketed by reporter. A load reads only affected buckets.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        concordance: DataFrame,
        buckets: int = DEFAULT_BUCKETS,
    ):
        self.table = StoredTable(spark, path, ["year"], "reporter_iso", buckets)
        self._concordance = concordance

    @temporary_scratch()
    def load(self, cleaned: DataFrame, batch: int) -> None:
        """Insert the panel rows that are not yet stored, setting ``first_batch`` to ``batch``."""
        panel = tariff_panel(cleaned, self._concordance)
        panel_with_batch = panel.withColumn("first_batch", F.lit(batch))
        self.table.insert_missing(
            panel_with_batch, key=panel.columns, within=SCHEDULE_KEY
        )

    def read(self) -> DataFrame:
        """Return the panel, including the batch in which each row first appeared."""
        return self.table.read()


class CurrentPanel:
    """A tariff panel holding the complete latest delivery of each schedule.

    Batches may arrive out of order, but a delivery must not span batches. Lines without a
    reporter belong to no schedule and are stored in ``unattributed``.
    """

    def __init__(self, spark: SparkSession, path: str, concordance: DataFrame):
        self.table = VersionedTable(spark, f"{path}/panel", SCHEDULE_KEY)
        self.unattributed = StoredTable(spark, f"{path}/unattributed")
        self._concordance = concordance

    @temporary_scratch()
    def load(self, cleaned: DataFrame) -> None:
        """Overwrite only the schedules for which the batch has a newer delivery."""
        has_reporter = F.col("reporter_iso3").isNotNull()
        self.unattributed.insert_missing(
            cleaned.where(~has_reporter).distinct(), key=_LINE_KEY
        )
        valid_lines = cleaned.where(has_reporter & F.col("nomen_code").isin(*REVISIONS))
        deliveries = (
            with_current_reporter(valid_lines)
            .select(*SCHEDULE_KEY, *DELIVERY_KEY)
            .distinct()
        )
        newer_deliveries = self.table.index.newer_versions(
            deliveries, SCHEDULE_KEY, DELIVERY_KEY
        )
        harmonized = harmonize_codes(cleaned, self._concordance)
        columns = columns_except(harmonized, (*PROVENANCE_COLUMNS, *PRODUCT_KEY))
        updates = harmonized.join(
            newer_deliveries, newer_deliveries.columns, "left_semi"
        ).select(*columns, *DELIVERY_KEY)
        self.table.replace(newer_deliveries, updates.distinct())

    def read(self) -> DataFrame:
        """Return the panel, with the ``received_at`` and ``file_path`` of each row's delivery."""
        return self.table.read()


class RateHistory:
    """The version history of each delivered rate, with validity intervals (SCD Type 2).

    Observations are stored alongside the versions because a late-arriving delivery can fall between
    two with the same rate. Batches may therefore arrive out of order, and the history always
    matches that of a single full load.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = DEFAULT_BUCKETS):
        observations_path = f"{path}/observations"
        self.observations = StoredTable(
            spark, observations_path, ["year"], "reporter_iso", buckets
        )
        self.versions = VersionedTable(spark, f"{path}/versions", SCHEDULE_KEY)

    @temporary_scratch()
    def load(self, cleaned: DataFrame) -> None:
        """Rebuild the versions of the schedules for which the batch has a new observation."""
        incoming = rate_observations(
            materialize(filter_valid_rates(cleaned), "delivered")
        )
        new_observations, new_count = materialize_with_count(
            self.observations.missing(incoming, _LINE_KEY, SCHEDULE_KEY), "new"
        )
        if self.observations.is_empty():
            combined = new_observations
        elif new_count:
            combined = new_observations.unionByName(
                self.observations.read_groups(new_observations, SCHEDULE_KEY)
            )
        else:
            return
        affected_schedules = materialize(
            new_observations.select(*SCHEDULE_KEY).distinct(), "schedules"
        )
        self.versions.replace(affected_schedules, rate_versions(combined))
        # Append the observations last, so a retry of an interrupted load still treats them as new.
        self.observations.append(new_observations)

    def read(self) -> DataFrame:
        """Return all versions; ``valid_to`` is null for the current ones."""
        return self.versions.read()

    def as_of(self, timestamp: str) -> DataFrame:
        """Return the rates as known at a UTC timestamp, e.g. ``2015-06-30 12:00:00``."""
        as_of_time = F.lit(timestamp).cast("timestamp_ntz")
        is_unexpired = F.col("valid_to").isNull() | (F.col("valid_to") > as_of_time)
        return (
            self.read()
            .where((F.col("valid_from") <= as_of_time) & is_unexpired)
            .drop("valid_to")
        )
