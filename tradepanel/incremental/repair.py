"""Recovery of treaty records excluded from a stored panel by unresolved country names."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradepanel.countries.names import CountryLookup
from tradepanel.countries.upkeep import suggest_aliases
from tradepanel.functions.text import ascii_fold
from tradepanel.schema import FIRST_YEAR
from tradepanel.storage.scratch import empty_table, materialize, temporary_scratch
from tradepanel.storage.stored_table import StoredTable
from tradepanel.treaties.panel import TREATY_FLAG_COLUMN, PANEL_COLUMNS, COUNTRY_COLUMNS

_ALIAS_SCHEMA = "folded_name string, country_iso string"
_NAME_COLUMNS = dict(zip(COUNTRY_COLUMNS, ("name1", "name2"), strict=True))


class RepairableTreatyPanel:
    """A stored treaty panel that also retains the raw country names and the unresolved rows.

    New aliases can then be applied to only the affected years, without the source treaty records.
    """

    def __init__(self, spark: SparkSession, path: str, lookup: CountryLookup):
        self.rows = StoredTable(spark, f"{path}/rows", ["year"])
        self.aliases = StoredTable(spark, f"{path}/aliases")
        self._spark, self._lookup = spark, lookup

    def build(self, dyads: DataFrame, first_year: int = FIRST_YEAR) -> None:
        """Resolve country codes and store the records, along with the lookup's aliases."""
        name_columns = (
            F.col(code_column).alias(name_column)
            for code_column, name_column in _NAME_COLUMNS.items()
        )
        df = dyads.select("year", *name_columns, F.col(TREATY_FLAG_COLUMN).alias("rta"))
        df = df.where((F.col("year") >= first_year) & F.col("rta").isNotNull())
        # A name can match several register rows; its record is excluded only if none has a code.
        by_name = self._lookup.register.groupBy("country_name_english")
        min_codes = by_name.agg(F.min("country_iso").alias("country_iso"))
        deduplicated_lookup = replace(self._lookup, register=min_codes)
        for code_column, name_column in _NAME_COLUMNS.items():
            df = deduplicated_lookup.resolve(df, name_column, code_column).withColumn(
                f"{name_column}_unknown", F.isnull(code_column)
            )
            df = self._lookup.resolve(df, name_column, code_column)
        initial_aliases = self._lookup.aliases
        initial_aliases = (
            empty_table(self._spark, _ALIAS_SCHEMA)
            if initial_aliases is None
            else initial_aliases
        )
        self.aliases.compact(initial_aliases.select("folded_name", "country_iso"))
        self.rows.compact(df.withColumn("recovered", _has_unknown_name()))

    @temporary_scratch()
    def repair(self, aliases: DataFrame) -> None:
        """Apply (``country_name``, ``country_iso``) aliases and append them to the alias table.

        Aliases are deduplicated by ASCII-folded name, keeping the minimum code. Existing aliases
        are left unchanged. The alias table is written last, so an interrupted repair can be rerun.
        """
        folded_name = ascii_fold(F.col("country_name")).alias("folded_name")
        new_aliases = (
            aliases.groupBy(folded_name)
            .agg(F.min("country_iso").alias("country_iso"))
            .dropna()
        )
        new_aliases = materialize(
            new_aliases.join(self.aliases.read(), "folded_name", "left_anti"), "aliases"
        )
        if new_aliases.isEmpty():
            return
        changed_rows = _apply_aliases(self.rows.read(), new_aliases).where("changed")
        self.rows.replace(
            _apply_aliases(self.rows.read(near=changed_rows), new_aliases).drop(
                "changed"
            )
        )
        self.aliases.append(new_aliases)

    def repair_misspellings(self, dyads: DataFrame) -> None:
        """Map each unresolved name in ``dyads`` to the code of the closest known spelling."""
        self.repair(suggest_aliases(dyads, self._lookup))

    def read(self) -> DataFrame:
        """Return the panel; ``recovered`` flags rows whose record was excluded before repair."""
        return (
            self.rows.read()
            .dropna(subset=list(COUNTRY_COLUMNS))
            .select(*PANEL_COLUMNS, "recovered")
        )

    def unresolved(self) -> DataFrame:
        """Return the stored records, with raw names, where either country still has no code."""
        return self.rows.read().where(_has_unknown_name()).drop("recovered")


def _has_unknown_name() -> Column:
    return F.col("name1_unknown") | F.col("name2_unknown")


def _apply_aliases(df: DataFrame, aliases: DataFrame) -> DataFrame:
    """Update country codes from matching aliases and flag the rows where a code ``changed``."""
    df = df.withColumn("changed", F.lit(False))
    for code_column, name_column in _NAME_COLUMNS.items():
        joined = df.join(
            aliases, ascii_fold(F.col(name_column)) == F.col("folded_name"), "left"
        )
        resolved_code = F.coalesce("country_iso", code_column)
        updates = {
            code_column: resolved_code,
            f"{name_column}_unknown": F.col(f"{name_column}_unknown")
            & F.isnull("country_iso"),
            "changed": F.col("changed") | ~resolved_code.eqNullSafe(F.col(code_column)),
        }
        df = joined.withColumns(updates).select(df.columns)
    return df
