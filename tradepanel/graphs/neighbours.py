"""Common-neighbour counts for node pairs, computed without enumerating two-hop paths."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradepanel.graphs.edges import symmetrize_edges
from tradepanel.operators.ordering import number_rows
from tradepanel.storage.scratch import materialize

_WORDS_PER_TILE = 8
_NODES_PER_TILE = 64 * _WORDS_PER_TILE


def count_common_neighbours(
    pairs: DataFrame, edges: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Add ``src_degree``, ``dst_degree`` and ``n_common`` to distinct pairs, adjacent or not.

    Each node's neighbours are encoded as fixed-size bitmaps of 512 nodes, and only non-empty
    bitmaps are stored. Each pair joins the bitmaps of its lower-degree node to those of the other
    node, so a hub costs no more than its low-degree neighbours, and a dense cluster takes one row
    where path enumeration would take hundreds.
    """
    tiles = materialize(_build_neighbour_bitmaps(edges, scope), "neighbours")
    degrees = tiles.groupBy(*scope, "node").agg(F.sum("n_set").alias("degree"))
    for endpoint in ("src", "dst"):
        pairs = pairs.join(
            degrees.toDF(*scope, endpoint, f"{endpoint}_degree"),
            [*scope, endpoint],
            "left",
        )
    pairs = pairs.fillna(0, ["src_degree", "dst_degree"])

    src_has_lower_degree = F.col("src_degree") <= F.col("dst_degree")
    ordered_endpoints = {
        "_lesser": F.when(src_has_lower_degree, F.col("src")).otherwise(F.col("dst")),
        "_greater": F.when(src_has_lower_degree, F.col("dst")).otherwise(F.col("src")),
    }
    bitmaps = tiles.select(*scope, "node", "tile", "words")
    low_degree_bitmaps = bitmaps.toDF(*scope, "_lesser", "_tile", "_ours")
    high_degree_bitmaps = bitmaps.toDF(*scope, "_greater", "_tile", "_theirs")
    intersection_size = sum(
        F.bit_count(F.col("_ours")[word_index].bitwiseAND(F.col("_theirs")[word_index]))
        for word_index in range(_WORDS_PER_TILE)
    )
    return (
        pairs.withColumns(ordered_endpoints)
        .join(low_degree_bitmaps, [*scope, "_lesser"], "left")
        .join(high_degree_bitmaps, [*scope, "_greater", "_tile"], "left")
        .groupBy(*pairs.columns)
        .agg(F.coalesce(F.sum(intersection_size), F.lit(0)).alias("n_common"))
    )


def _build_neighbour_bitmaps(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    adjacency = symmetrize_edges(edges, scope)
    node_positions = number_rows(adjacency.select("dst").distinct(), ["dst"])
    position = F.col("position")
    tile_index = F.floor(position / _NODES_PER_TILE)
    word_index = F.floor(position % _NODES_PER_TILE / 64)
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), (position % 64).cast("int")
    )
    words = [
        F.bit_or(F.when(word_index == index, bit_mask).otherwise(0))
        for index in range(_WORDS_PER_TILE)
    ]
    return (
        adjacency.join(node_positions, "dst")
        .groupBy(*scope, F.col("src").alias("node"), tile_index.alias("tile"))
        .agg(F.array(*words).alias("words"), F.count("*").alias("n_set"))
    )
