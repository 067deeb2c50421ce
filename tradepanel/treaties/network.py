"""Graph metrics for the yearly treaty network. All functions take the treaty pairs table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradepanel.graphs.components import connected_components
from tradepanel.graphs.distances import hop_distances
from tradepanel.graphs.edges import compute_degrees
from tradepanel.graphs.neighbours import count_common_neighbours
from tradepanel.graphs.pagerank import pagerank
from tradepanel.operators.ordering import first_row_per_key
from tradepanel.storage.scratch import materialize
from tradepanel.treaties.pairs import PAIR_KEY

YEAR_KEY = ["year"]


def build_treaty_edges(pairs: DataFrame) -> DataFrame:
    """Return the edge list (``year``, ``src``, ``dst``) of pairs with an agreement in force."""
    return (
        pairs.where(F.col("rta") == 1)
        .select("year", *PAIR_KEY)
        .toDF("year", "src", "dst")
    )


def compute_clustering_coefficients(pairs: DataFrame) -> DataFrame:
    """Compute each country's yearly triangle count and local clustering coefficient.

    The coefficient is near 1 inside a bloc and near 0 for a hub of bilateral agreements.
    """
    edges = materialize(build_treaty_edges(pairs), "links")
    degree = F.col("n_partners")
    return (
        count_common_neighbours(edges, edges, YEAR_KEY)
        .withColumn("country_iso", F.explode(F.array("src", "dst")))
        .groupBy("year", "country_iso")
        .agg(
            F.count("*").alias("n_partners"),
            (F.sum("n_common") / 2).cast("long").alias("n_triangles"),
        )
        .withColumn(
            "clustering", F.try_divide("n_triangles", degree * (degree - 1) / 2)
        )
    )


def find_blocs(pairs: DataFrame) -> DataFrame:
    """Find each year's connected components, labelled by their smallest country code."""
    pairs = _stored(pairs)
    components = connected_components(
        _get_country_nodes(pairs), build_treaty_edges(pairs), YEAR_KEY
    )
    return components.toDF("year", "country_iso", "bloc_id", "bloc_size")


def compute_hub_distance(pairs: DataFrame) -> DataFrame:
    """Compute the shortest-path distance from each country to the year's highest-degree country.

    ``hops`` is null for countries that are unreachable from the hub.
    """
    pairs = _stored(pairs)
    edges = materialize(build_treaty_edges(pairs), "links")
    hubs = first_row_per_key(
        compute_degrees(edges, YEAR_KEY), YEAR_KEY, [F.desc("degree"), "node"]
    )
    distances = hop_distances(edges, hubs, YEAR_KEY)
    hub_by_year = distances.where(F.col("hops") == 0).select(
        "year", F.col("node").alias("hub_iso")
    )
    return (
        _get_country_nodes(pairs)
        .join(distances, ["year", "node"], "left")
        .join(hub_by_year, YEAR_KEY)
        .select("year", F.col("node").alias("country_iso"), "hub_iso", "hops")
    )


def centrality(pairs: DataFrame) -> DataFrame:
    """Compute the yearly PageRank of each country with at least one partner."""
    edges = materialize(build_treaty_edges(pairs), "links")
    return pagerank(edges, YEAR_KEY).toDF("year", "country_iso", "n_partners", "score")


def _stored(pairs: DataFrame) -> DataFrame:
    return materialize(pairs.select("year", *PAIR_KEY, "rta"), "pairs")


def _get_country_nodes(pairs: DataFrame) -> DataFrame:
    return pairs.select("year", F.explode(F.array(*PAIR_KEY)).alias("node")).distinct()
