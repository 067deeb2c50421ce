"""Set similarity self-join that returns similar document pairs or their connected components."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradepanel.graphs.components import connected_components
from tradepanel.llm.similarity.prefix_index import (
    Threshold,
    link_to_pivots,
    build_prefix_index,
    verify_candidates,
)
from tradepanel.operators.joins import prevent_broadcast, enable_skew_join
from tradepanel.operators.ordering import first_row_per_key
from tradepanel.storage.scratch import (
    promote_to_outer_scope,
    materialize,
    temporary_scratch,
)

# Generates candidate pairs from index entries with columns (key, set_id, size, reach, group).
CandidateSearch = Callable[[DataFrame, Threshold], DataFrame]


class SetSimilarityJoin:
    """Exact self-join of a materialized table with ``row_id``, ``doc_id`` and sorted ``elements``.

    Rows with identical sets form an equivalence class, represented in the join by the row with the
    minimum ``doc_id`` (nulls last). Rows with empty sets match nothing.
    """

    def __init__(self, rows: DataFrame, threshold: Threshold, search: CandidateSearch):
        digest = F.struct(*(F.xxhash64(F.lit(seed), "elements") for seed in range(2)))
        self._members = rows.where(F.size("elements") > 0).withColumn("digest", digest)
        self._loners = rows.where(F.size("elements") == 0).drop("elements")
        self._threshold, self._search = threshold, search

    def pairs(self) -> tuple[DataFrame, DataFrame]:
        """Return all similar pairs of classes, and the input rows labeled with their ``class_id``.

        Each pair has ``class_a`` (the smaller ID), ``class_b`` (the larger ID) and ``similarity``.
        """
        with temporary_scratch():
            sets = self._sets()
            entries = build_prefix_index(sets, self._threshold).withColumn(
                "group", F.col("set_id")
            )
            edges = self._links(sets, entries)
            for side in ("src", "dst"):
                ids = sets.select(
                    F.col("set_id").alias(side), F.col("doc_id").alias(f"{side}_id")
                )
                edges = edges.join(prevent_broadcast(ids), side)
            ids = F.array_sort(F.array("src_id", "dst_id"))
            pairs = edges.select(
                ids[0].alias("class_a"), ids[1].alias("class_b"), "similarity"
            )
            pairs = promote_to_outer_scope(materialize(pairs, "pairs"))
            representatives = sets.select(
                "digest", F.struct("doc_id", "set_id").alias("head")
            )
            members = self._labelled(
                promote_to_outer_scope(materialize(representatives, "classes")),
                "class_id",
            )
        return pairs, members

    def groups(self) -> DataFrame:
        """Return the rows with their ``component_id``, flagging one per component as ``kept``.

        Sets linked to the same pivot are already connected, so they are not compared.
        """
        with temporary_scratch():
            sets = self._sets()
            entries = build_prefix_index(sets, self._threshold)
            pivot_edges = materialize(
                link_to_pivots(sets, entries, self._threshold), "led"
            )
            pivots = pivot_edges.select(
                F.col("src").alias("set_id"), F.col("dst").alias("group")
            )
            entries = entries.join(prevent_broadcast(pivots), "set_id", "left")
            entries = entries.withColumn("group", F.coalesce("group", "set_id"))
            edges = pivot_edges.unionByName(self._links(sets, entries))

            nodes = sets.select(
                F.col("set_id").alias("node"), "set_id", "doc_id", "digest"
            )
            nodes = nodes.join(
                prevent_broadcast(connected_components(nodes, edges)), "node"
            )
            min_member = F.min(F.struct(F.isnull("doc_id"), "doc_id", "set_id")).alias(
                "head"
            )
            representatives = nodes.join(
                enable_skew_join(nodes.groupBy("component").agg(min_member)),
                "component",
            )
            representatives = promote_to_outer_scope(
                materialize(representatives.select("digest", "head"), "heads")
            )
        return self._labelled(representatives, "component_id")

    def _sets(self) -> DataFrame:
        sets = self._members.select(
            "digest", "doc_id", F.col("row_id").alias("set_id"), "elements"
        )
        return materialize(
            first_row_per_key(sets, ["digest"], ["doc_id", "set_id"]), "sets"
        )

    def _links(self, sets: DataFrame, entries: DataFrame) -> DataFrame:
        entries = entries.select("key", "set_id", "size", "reach", "group")
        return verify_candidates(
            self._search(entries, self._threshold), sets, self._threshold
        )

    def _labelled(self, representatives: DataFrame, label_col: str) -> DataFrame:
        is_representative = F.col("row_id") == F.col("head.set_id")
        members = self._members.join(
            prevent_broadcast(representatives), "digest"
        ).select(
            *self._loners.columns,
            F.col("head.doc_id").alias(label_col),
            is_representative.alias("kept"),
        )
        singletons = self._loners.withColumns(
            {label_col: F.col("doc_id"), "kept": F.lit(True)}
        )
        return members.unionByName(singletons)
