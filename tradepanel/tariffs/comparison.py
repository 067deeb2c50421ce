"""Pairwise comparison of countries' tariff schedules within a year."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradepanel.graphs.components import connected_components
from tradepanel.graphs.edges import compute_degrees
from tradepanel.operators.pair_comparison import compare_pairs
from tradepanel.operators.set_similarity import find_similar_sets
from tradepanel.schema import RATE_TOLERANCE
from tradepanel.storage.scratch import materialize
from tradepanel.tariffs.panel import PANEL_KEY
from tradepanel.treaties.network import build_treaty_edges
from tradepanel.treaties.pairs import PAIR_KEY


def find_similar_schedules(panel_df: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Find reporter pairs with near-duplicate schedules, a sign of a customs union or a copied file.

    Schedules are compared by the Jaccard similarity of their (product, simple average) sets.
    """
    rates_df = panel_df.select(*PANEL_KEY, "simple_average").dropna().distinct()
    item = F.concat_ws("|", "commodity_code", F.col("simple_average").cast("string"))
    entries_df = rates_df.select(
        "year", F.col("reporter_iso").alias("owner"), item.alias("item")
    )
    pairs_df = find_similar_sets(entries_df, ["year"], threshold)
    return pairs_df.withColumnsRenamed({"src": "reporter_a", "dst": "reporter_b"})


def compute_partner_tariff_gaps(rates_df: DataFrame, pairs_df: DataFrame) -> DataFrame:
    """Compute the gap between treaty partners' external tariffs over the products they have in common.

    Customs union members have no gap, whereas free trade area members keep their own tariffs.
    """
    entries_df = rates_df.select(*PANEL_KEY, "rate").toDF(
        "year", "owner", "item", "value"
    )
    entries_df = materialize(entries_df, "rates")
    return compare_pairs(
        build_treaty_edges(pairs_df), entries_df, ["year"], RATE_TOLERANCE
    ).select(
        "year",
        F.col("src").alias("country_a"),
        F.col("dst").alias("country_b"),
        F.col("n_shared").alias("n_products"),
        (F.col("total_gap") / F.col("n_shared")).alias("mean_gap"),
        (F.col("n_equal") / F.col("n_shared")).alias("equal_share"),
    )


def detect_customs_unions(
    gaps_df: DataFrame, min_equal_share: float = 0.8
) -> DataFrame:
    """Find groups of treaty partners with a common external tariff in each year.

    Two partners share an edge if at least ``min_equal_share`` of their rates match. Each connected
    component is a union, identified by its smallest country code.
    """
    matching_pairs_df = gaps_df.where(F.col("equal_share") >= min_equal_share).select(
        "year", *PAIR_KEY
    )
    edges_df = materialize(matching_pairs_df.toDF("year", "src", "dst"), "links")
    components_df = connected_components(
        compute_degrees(edges_df, ["year"]), edges_df, ["year"]
    )
    return components_df.toDF("year", "country_iso", "union_id", "union_size")
