"""Resolve country names to codes by exact match, with overrides from normalized aliases."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradepanel.countries.aliases import DEFAULT_ALIASES
from tradepanel.functions.codes import recode
from tradepanel.functions.text import ascii_fold
from tradepanel.operators.joins import natural_left_join
from tradepanel.sources.inputs import Inputs


@dataclass(frozen=True)
class CountryLookup:
    """Lookup tables that map country names to codes.

    ``register`` (``country_iso``, ``country_name_english``) is joined on the raw name. The join is
    null-safe and sensitive to case, whitespace and Unicode form. ``aliases`` (unique
    ``folded_name``, ``country_iso``) and ``default_aliases`` are matched on the normalized name.
    The order of precedence is ``aliases``, ``default_aliases``, then ``register``.
    """

    register: DataFrame
    aliases: DataFrame | None = None
    default_aliases: Mapping[str, str] = field(default_factory=lambda: DEFAULT_ALIASES)

    @classmethod
    def load(cls, inputs: Inputs) -> CountryLookup:
        aliases = (
            inputs.table("country_aliases") if inputs.has("country_aliases") else None
        )
        return cls(inputs.table("country_names"), aliases)

    def resolve(self, df: DataFrame, name: str, code: str) -> DataFrame:
        """Resolve column ``name`` to a country code in column ``code``, or null if unmatched.

        A name with several register rows yields one output row per match, even if an alias applies.
        """
        matched_df = self.with_alias_code(df, name, "_alias_code")
        matched_df = self.with_register_code(matched_df, name, "_register_code")
        resolved_df = matched_df.withColumn(
            code, F.coalesce("_alias_code", "_register_code")
        )
        return resolved_df.drop("_alias_code", "_register_code")

    def with_register_code(self, df: DataFrame, name: str, code: str) -> DataFrame:
        """Left join the register on column ``name``. Multiple matches yield multiple rows."""
        register_df = self.register.select(
            F.col("country_name_english").alias(name), F.col("country_iso").alias(code)
        )
        return natural_left_join(df, register_df)

    def with_alias_code(self, df: DataFrame, name: str, code: str) -> DataFrame:
        """Add the alias code for column ``name`` as column ``code``, preserving the row count."""
        normalized_name = F.col("_folded")
        # The hash-based isin check avoids a linear scan of the map literal for most names.
        defaults = self.default_aliases
        alias_code = F.when(
            normalized_name.isin(*defaults), recode(normalized_name, defaults)
        )
        df = df.withColumn("_folded", ascii_fold(F.col(name)))
        if self.aliases is not None:
            aliases_df = self.aliases.select(
                F.col("folded_name").alias("_folded"), F.col("country_iso").alias(code)
            )
            df = df.join(aliases_df, "_folded", "left")
            alias_code = F.coalesce(code, alias_code)
        return df.withColumn(code, alias_code).drop("_folded")


def explode_country_names(dyads: DataFrame) -> DataFrame:
    """Explode each treaty record into one (``year``, ``country_name``) row per country."""
    return dyads.select(
        "year", F.explode(F.array("country1", "country2")).alias("country_name")
    )


def resolve_names(dyads: DataFrame, lookup: CountryLookup) -> DataFrame:
    """Return the code and match type (alias, name or none) of each distinct country name."""
    names = explode_country_names(dyads).select("country_name").distinct()
    matched_df = lookup.with_alias_code(names, "country_name", "alias_code")
    matched_df = lookup.with_register_code(matched_df, "country_name", "register_code")
    resolved_by = (
        F.when(F.col("alias_code").isNotNull(), "alias")
        .when(F.col("register_code").isNotNull(), "name")
        .otherwise("none")
    )
    return matched_df.select(
        "country_name",
        ascii_fold(F.col("country_name")).alias("folded_name"),
        F.coalesce("alias_code", "register_code").alias("country_iso"),
        resolved_by.alias("resolved_by"),
    )
