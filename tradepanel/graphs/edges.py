"""Edge table transformations shared by the graph algorithms."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def symmetrize_edges(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Return each edge in both directions, using a single pass over ``edges``."""
    reversed_edge = F.struct(F.col("dst").alias("src"), F.col("src").alias("dst"))
    return edges.select(
        *scope, F.inline(F.array(F.struct("src", "dst"), reversed_edge))
    )


def compute_degrees(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Return the ``degree`` of each ``node`` that has at least one edge."""
    endpoints = edges.select(*scope, F.explode(F.array("src", "dst")).alias("node"))
    return endpoints.groupBy(*scope, "node").agg(F.count("*").alias("degree"))


def relabel(
    df: DataFrame, column: str, labels: DataFrame, scope: Sequence[str]
) -> DataFrame:
    """Replace each node in ``column`` with its ``label``, leaving unlabelled nodes unchanged."""
    lookup = labels.select(
        *scope, F.col("node").alias(column), F.col("label").alias("_label")
    )
    joined = df.join(lookup, [*scope, column], "left")
    return joined.withColumn(column, F.coalesce("_label", column)).select(df.columns)
