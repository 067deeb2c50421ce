"""Group product codes from all revisions into families that are closed under splits and merges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradepanel.graphs.components import connected_components
from tradepanel.schema import REVISION_COLUMNS


def build_product_families(concordance: DataFrame) -> DataFrame:
    """Return one row per revision and code, with its ``family_id`` and ``family_size``.

    Codes on the same concordance row are linked, and a family is a connected component of the
    resulting graph. Its ID is its smallest member, such as ``H0:010310``.
    """
    node_ids = [
        F.concat(F.lit(f"{code}:"), column) for code, column in REVISION_COLUMNS.items()
    ]
    linked_codes = concordance.select(
        F.array_compact(F.array(*node_ids)).alias("members")
    )
    edges = linked_codes.select(
        F.get("members", 0).alias("src"), F.explode("members").alias("dst")
    )
    nodes = edges.select(F.col("dst").alias("node")).distinct()
    revision_and_code = F.split("node", ":", 2)
    return connected_components(nodes, edges).select(
        revision_and_code[0].alias("nomen_code"),
        revision_and_code[1].alias("product_code"),
        F.col("component").alias("family_id"),
        F.col("size").alias("family_size"),
    )
