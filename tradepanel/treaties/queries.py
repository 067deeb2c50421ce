"""Treaty queries over the tables in an input directory."""

from pyspark.sql import DataFrame, SparkSession

from tradepanel.countries.reporters import known_reporters
from tradepanel.tables import Tables
from tradepanel.treaties import communities, memberships, network, pairs, panel


def treaty_row_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly counts of treaty records kept, duplicated by joins or dropped, with the reason."""
    tables = Tables(spark, data_dir)
    return panel.reconcile_row_counts(tables.dyads, tables.lookup)


def audit_treaty_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Treaty panel country codes that are missing from the code list or the trade data."""
    tables = Tables(spark, data_dir)
    return panel.audit_countries(tables.treaty_panel, known_reporters(tables))


def treaty_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One treaty status per year and unordered pair of countries."""
    return Tables(spark, data_dir).pairs


def treaty_panel_balanced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced treaty panel covering both directions and every year from 2002 to 2020."""
    return pairs.build_balanced_panel(Tables(spark, data_dir).pairs)


def treaty_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start and end years of each pair's agreement spells."""
    return pairs.build_agreement_spells(Tables(spark, data_dir).pairs)


def treaty_partner_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Treaty partner counts per country and year, including partners gained and lost."""
    return pairs.count_partners(Tables(spark, data_dir).pairs)


def treaty_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Triangle count and local clustering coefficient per country and year."""
    return network.compute_clustering_coefficients(Tables(spark, data_dir).pairs)


def treaty_blocs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected components (blocs) of each year's treaty network."""
    return network.find_blocs(Tables(spark, data_dir).pairs)


def treaty_hub_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shortest-path distance from each country to the year's highest-degree country."""
    return network.compute_hub_distance(Tables(spark, data_dir).pairs)


def treaty_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each country's PageRank in each year's treaty network."""
    return network.centrality(Tables(spark, data_dir).pairs)


def treaty_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Community assignment per country and year, with IDs that are stable across years."""
    return communities.track_communities(Tables(spark, data_dir).pairs)


def treaty_community_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, new member count and cohesion of each community per year."""
    return communities.summarize_community_history(treaty_communities(spark, data_dir))


def agreement_memberships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members of each named agreement, with the years they joined, left and rejoined."""
    tables = Tables(spark, data_dir)
    titled_panel = panel.treaty_panel(
        tables.dyads, tables.lookup, keep=[memberships.TITLES_COLUMN]
    )
    return memberships.build_membership_spells(titled_panel, tables.pairs)
