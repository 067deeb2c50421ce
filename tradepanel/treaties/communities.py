"""Community detection and year-over-year community tracking in the treaty network."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradepanel.graphs.components import connected_components
from tradepanel.graphs.edges import compute_degrees
from tradepanel.graphs.modularity import communities, filter_intra_community_edges
from tradepanel.operators.ordering import first_row_per_key
from tradepanel.operators.yearly import previous_year_value
from tradepanel.storage.scratch import materialize
from tradepanel.treaties.network import YEAR_KEY, build_treaty_edges


def track_communities(pairs: DataFrame) -> DataFrame:
    """Return one community assignment per year for each country with at least one partner.

    Communities are detected per year by modularity optimization. A community inherits the
    ``community_id`` of one from the previous year when each is the other's largest overlap, so the
    larger part keeps the ID in a merge or split. The ID combines the community's first year and its
    smallest member code in that year, e.g. ``2002:arg``. ``previous_community_id`` identifies
    countries that changed community, and ``n_partners_inside`` is the intra-community degree.
    """
    edges = materialize(build_treaty_edges(pairs), "links")
    group_key = F.struct("year", F.col("community").alias("founder"))
    members = materialize(
        communities(edges, YEAR_KEY).withColumn("group", group_key), "members"
    )
    intra_edges = filter_intra_community_edges(
        edges, members.withColumnRenamed("community", "label"), YEAR_KEY
    )
    node_key = ["year", "node"]
    return (
        members.join(_assign_community_ids(members), "group")
        .join(compute_degrees(edges, YEAR_KEY), node_key)
        .join(
            compute_degrees(intra_edges, YEAR_KEY).withColumnRenamed(
                "degree", "inside"
            ),
            node_key,
            "left",
        )
        .select(
            "year",
            F.col("node").alias("country_iso"),
            "community_id",
            F.col("size").alias("community_size"),
            F.col("degree").alias("n_partners"),
            F.coalesce("inside", F.lit(0)).alias("n_partners_inside"),
            previous_year_value("community_id", ["node"]).alias(
                "previous_community_id"
            ),
        )
    )


def summarize_community_history(assignments: DataFrame) -> DataFrame:
    """Return the size, new member count and cohesion of each community per year.

    ``inside_share`` is the fraction of the members' total degree that is intra-community.
    ``modularity`` is the community's contribution and sums to the year's overall modularity.
    """
    is_same_community = F.col("community_id").eqNullSafe(F.col("previous_community_id"))
    community_stats = assignments.groupBy("year", "community_id").agg(
        F.count("*").alias("n_members"),
        F.count_if(~is_same_community).alias("n_joined"),
        F.sum("n_partners").alias("volume"),
        F.sum("n_partners_inside").alias("inside"),
    )
    community_stats = materialize(community_stats, "groups")
    yearly_totals = community_stats.groupBy("year").agg(F.sum("volume").alias("total"))
    intra_degree = F.col("inside")
    volume = F.col("volume")
    total_volume = F.col("total")
    return community_stats.join(yearly_totals, YEAR_KEY).select(
        "year",
        "community_id",
        "n_members",
        "n_joined",
        (intra_degree / volume).alias("inside_share"),
        (intra_degree / total_volume - (volume / total_volume) ** 2).alias(
            "modularity"
        ),
    )


def _assign_community_ids(members: DataFrame) -> DataFrame:
    """Map each yearly ``group`` to a ``community_id`` that is stable across years."""
    transitions = members.select(previous_year_value("group", ["node"]), "group").toDF(
        "src", "dst"
    )
    overlaps = transitions.where(F.col("src").isNotNull()).groupBy("src", "dst").count()
    successors = first_row_per_key(overlaps, ["src"], [F.desc("count"), "dst"])
    predecessors = first_row_per_key(overlaps, ["dst"], [F.desc("count"), "src"])
    mutual_matches = successors.join(predecessors, ["src", "dst"], "left_semi")
    group_nodes = members.select(F.col("group").alias("node")).distinct()
    community_id = F.concat_ws(
        ":", F.col("component.year").cast("string"), "component.founder"
    )
    return connected_components(group_nodes, mutual_matches).select(
        F.col("node").alias("group"), community_id.alias("community_id")
    )
