"""Streaming aggregations whose results do not depend on arrival order or batch boundaries."""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradepanel.countries.names import CountryLookup
from tradepanel.countries.reporters import find_failed_checks, known_reporters
from tradepanel.storage.scratch import materialize
from tradepanel.streaming.job import RunningAggregate
from tradepanel.tariffs.cleaning import clean_tariffs, parse_tariffs
from tradepanel.tariffs.deliveries import ARRIVAL_ORDER, RATE_KEY, filter_valid_rates
from tradepanel.tariffs.quality import has_known_revision
from tradepanel.treaties.panel import COUNTRY_COLUMNS, build_timestamped_panel


class TreatyStatusStream(RunningAggregate):
    """Tracks each ordered pair's treaty status, taken from the latest record of its latest year."""

    source = "treaty_dyads"
    key = COUNTRY_COLUMNS

    def transform(self, stream_df: DataFrame) -> DataFrame:
        panel_df = build_timestamped_panel(
            stream_df, CountryLookup.load(self.inputs), self.first_year
        )
        latest = F.max(F.struct("year", "recorded_at", "rta"))
        return panel_df.groupBy(*self.key).agg(
            latest["year"].alias("latest_year"),
            latest["rta"].alias("rta"),
            F.count("*").alias("n_records"),
        )


class ReporterAuditStream(RunningAggregate):
    """Tracks failed reporter checks, with first and last arrival times and affected row counts."""

    source = "tariff_lines"
    key = ("check_name", "reporter_iso3")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return (
            clean_tariffs(stream_df, self.first_year)
            .groupBy("reporter_iso3")
            .agg(
                F.count("*").alias("n_rows"),
                F.min("received_at").alias("first_received"),
                F.max("received_at").alias("last_received"),
            )
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        super().store(find_failed_checks(batch_df, self._known), batch_id)

    @cached_property
    def _known(self) -> DataFrame:
        """Known reporters, materialized once to avoid scanning the trade data in every batch."""
        return materialize(known_reporters(self.inputs), "known-reporters")


class DeliveryMonitorStream(RunningAggregate):
    """Counts the tariff lines received per day, in total and for each data quality issue."""

    source = "tariff_lines"
    key = ("received_date",)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return (
            parse_tariffs(stream_df)
            .groupBy(F.to_date("received_at").alias("received_date"))
            .agg(
                F.count("*").alias("n_rows"),
                F.count_if(F.col("year").isNull()).alias("n_bad_year"),
                F.count_if(~has_known_revision()).alias("n_unknown_revision"),
                F.count_if(F.col("reporter_iso3").isNull()).alias("n_no_reporter"),
                F.count_if(F.col("simple_average").isNull()).alias("n_no_rate"),
            )
        )


class RateRevisionStream(RunningAggregate):
    """Tracks rates whose latest value differs from their first. Reverted revisions are excluded.

    The state store holds every rate. Reading the result shuffles the changelog, so an unrevised
    rate is only logged when it might retract an earlier entry.
    """

    source = "tariff_lines"
    key = RATE_KEY

    def transform(self, stream_df: DataFrame) -> DataFrame:
        rate_record = F.struct(*ARRIVAL_ORDER, "simple_average")
        return (
            filter_valid_rates(clean_tariffs(stream_df, self.first_year))
            .groupBy(*self.key)
            .agg(
                F.min(rate_record)["simple_average"].alias("first_rate"),
                F.max(rate_record)["simple_average"].alias("latest_rate"),
                F.max(rate_record)["received_at"].alias("latest_received"),
                (F.min(rate_record) != F.max(rate_record)).alias("has_several_lines"),
            )
            .where("has_several_lines")
            .drop("has_several_lines")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        super().store(
            batch_df.where(_is_revised()) if self.log.is_empty() else batch_df, batch_id
        )

    def result(self) -> DataFrame:
        return super().result().where(_is_revised())


def _is_revised() -> Column:
    return F.col("first_rate") != F.col("latest_rate")
