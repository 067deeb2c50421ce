"""Membership history of named agreements, derived from the titles in the treaty records."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradepanel.functions.text import trim
from tradepanel.graphs.edges import symmetrize_edges
from tradepanel.operators.joins import prevent_broadcast, enable_skew_join
from tradepanel.storage.scratch import materialize
from tradepanel.treaties.pairs import PAIR_KEY, unordered_pair

TITLES_COLUMN = "treaty_titles"

_MEMBERSHIP_KEY = ["title", "country_iso"]


def build_membership_spells(titled_panel: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return spells of consecutive membership years per country and agreement, with partner counts.

    A panel row is included only if both it and its pair's resolved status show an agreement. Titles
    are semicolon-delimited. ``entry`` is ``initial`` if the spell starts in the title's first year,
    ``return`` if the country was previously a member, and ``accession`` otherwise.
    """
    titled_pairs = materialize(
        _explode_treaty_titles(titled_panel, pairs), "titled-links"
    )
    edges = titled_pairs.withColumnsRenamed({"country_a": "src", "country_b": "dst"})
    partners = symmetrize_edges(edges, ["year", "title"]).toDF(
        "year", *_MEMBERSHIP_KEY, "partner"
    )

    # The window sees one row per member and year, regardless of the number of partners.
    membership_window = Window.partitionBy(*_MEMBERSHIP_KEY).orderBy("year")
    member_years = partners.select(*_MEMBERSHIP_KEY, "year").distinct()
    member_years = member_years.withColumn(
        "nth_year", F.row_number().over(membership_window)
    )
    spells = (
        partners.join(prevent_broadcast(member_years), [*_MEMBERSHIP_KEY, "year"])
        .groupBy(*_MEMBERSHIP_KEY, F.col("year") - F.col("nth_year"))
        .agg(
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            F.count_distinct("partner").alias("n_partners"),
            (F.min("nth_year") > 1).alias("was_member"),
        )
    )
    entry_type = (
        F.when(F.col("first_year") == F.col("founded"), "initial")
        .when(F.col("was_member"), "return")
        .otherwise("accession")
    )
    founding_years = titled_pairs.groupBy("title").agg(F.min("year").alias("founded"))
    return spells.join(enable_skew_join(founding_years), "title").select(
        *_MEMBERSHIP_KEY,
        "first_year",
        "last_year",
        "n_partners",
        entry_type.alias("entry")
    )


def _explode_treaty_titles(titled_panel: DataFrame, pairs: DataFrame) -> DataFrame:
    return (
        titled_panel.where(F.col("rta") == 1)
        .withColumns(unordered_pair("country1", "country2"))
        .select(
            "year",
            *PAIR_KEY,
            F.explode(F.transform(F.split(TITLES_COLUMN, ";"), trim)).alias("title")
        )
        .where(F.col("title") != "")
        .join(pairs.where(F.col("rta") == 1), ["year", *PAIR_KEY], "left_semi")
        .distinct()
    )
