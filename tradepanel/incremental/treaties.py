"""Incremental loads of treaty records and their corrections into a stored panel."""

from pyspark.sql import DataFrame, SparkSession

from tradepanel.countries.names import CountryLookup
from tradepanel.schema import FIRST_YEAR
from tradepanel.storage.scratch import temporary_scratch
from tradepanel.storage.stored_table import StoredTable
from tradepanel.treaties.panel import (
    PANEL_COLUMNS,
    COUNTRY_COLUMNS,
    build_timestamped_panel,
)

_KEY = (*COUNTRY_COLUMNS, "year")


class CurrentTreatyPanel:
    """The latest treaty record per year and ordered pair, with ties broken by highest ``rta``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        lookup: CountryLookup,
        first_year: int = FIRST_YEAR,
    ):
        self.table = StoredTable(spark, path, ["year"])
        self._lookup = lookup
        self._first_year = first_year

    @temporary_scratch()
    def load(self, dyads: DataFrame) -> None:
        """Upsert the records that have a new key or supersede the stored version."""
        records = build_timestamped_panel(dyads, self._lookup, self._first_year)
        newer_records = self.table.newer_versions(
            records, _KEY, version=("recorded_at", "rta")
        )
        self.table.upsert(newer_records.select(*PANEL_COLUMNS, "recorded_at"), _KEY)

    def read(self) -> DataFrame:
        """Return the panel, with the ``recorded_at`` of each row."""
        return self.table.read()
