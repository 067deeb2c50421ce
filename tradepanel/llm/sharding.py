"""Assign rows to shards using a weighted hierarchy of regions, racks and shards.

At each level, every child gets a straw value from the hash of the row key and the child's name,
scaled by its weight, and the largest value is selected (CRUSH straw buckets: Weil et al., SC 2006).
Selection probability is proportional to weight. Straw values are independent of siblings, so a
topology change only moves rows into subtrees that gained weight or out of those that lost weight.
Uses only built-in Spark expressions.
"""

import json
import math
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradepanel.llm.common.rows import unnest_columns, nest_columns
from tradepanel.operators.ordering import number_rows

_CHILDREN_BY_PARENT_TYPE = (
    "array<array<struct<name: string, weight: double, node: int>>>"
)


@dataclass(frozen=True)
class Shard:
    """A leaf node of the shard tree. A shard with weight 0 receives no rows."""

    number: int
    region: str
    rack: str
    weight: float = 1.0

    @property
    def path(self) -> tuple[str, str, str]:
        return self.region, self.rack, str(self.number)


@dataclass(frozen=True)
class ShardTree:
    """Shards grouped by region and rack. A subtree's weight is its shards' total unless ``pinned``.

    A shard added in a new region receives a proportional share of rows, and no other rows move. A
    shard added to an existing rack increases the weight of that rack and region, so rows also move
    to their other shards. Pin their weights, keyed by ``(region,)`` and ``(region, rack)``, to
    limit rebalancing to the rack.
    """

    shards: tuple[Shard, ...]
    pinned: Mapping[tuple[str, ...], float] = field(default_factory=dict)

    def __post_init__(self) -> None:
        weights = [shard.weight for shard in self.shards]
        if len({shard.number for shard in self.shards}) < len(self.shards):
            raise ValueError("shard numbers must be unique")
        if not any(weights) or not all(0 <= weight < math.inf for weight in weights):
            raise ValueError(
                "shard weights must be finite, none negative and not all zero"
            )
        if not all(0 < weight < math.inf for weight in self.pinned.values()):
            raise ValueError("pinned weights must be finite and positive")

    @classmethod
    def uniform(cls, regions: int, racks: int, shards: int) -> "ShardTree":
        """Build an equal-weight ``regions`` x ``racks`` x ``shards`` tree, numbered from 0."""
        locations = enumerate(product(range(regions), range(racks), range(shards)))
        return cls(
            tuple(Shard(n, f"region-{i}", f"rack-{j}") for n, (i, j, _) in locations)
        )

    def with_shard(self, region: str, rack: str, weight: float = 1.0) -> "ShardTree":
        """Return a copy of the tree with a new shard that has the next shard number."""
        number = max(shard.number for shard in self.shards) + 1
        return replace(self, shards=(*self.shards, Shard(number, region, rack, weight)))

    def shard_of(self, key: Column) -> Column:
        """Return the shard number for ``key``. Keys are hashed as strings; null is a valid key."""
        key_hash = F.xxhash64(key.cast("string"))
        node = F.lit(0)
        for level in self._levels():
            children = F.from_json(F.lit(json.dumps(level)), _CHILDREN_BY_PARENT_TYPE)
            node = _select_child_by_straw(key_hash, F.get(children, node))
        return node

    def _levels(self) -> list[list[list[dict]]]:
        """Return each level's children, indexed by parent. A leaf's node ID is its shard number."""
        active_shards = [shard for shard in self.shards if shard.weight]
        levels, parent_ids = [], {(): 0}
        for depth in (1, 2, 3):
            shards_by_path = defaultdict(list)
            for shard in active_shards:
                shards_by_path[shard.path[:depth]].append(shard)
            children, node_ids = [[] for _ in parent_ids], {}
            for path, members in shards_by_path.items():
                node_ids[path] = members[0].number if depth == 3 else len(node_ids)
                weight = self.pinned.get(
                    path, math.fsum(shard.weight for shard in members)
                )
                child = {
                    "name": json.dumps(path),
                    "weight": weight,
                    "node": node_ids[path],
                }
                children[parent_ids[path[:-1]]].append(child)
            levels.append(children)
            parent_ids = node_ids
        return levels


def assign_shards(
    docs: DataFrame, tree: ShardTree, key: Column | str = "doc_id"
) -> DataFrame:
    """Add each row's ``shard`` and its ``slot``, a contiguous zero-based index within the shard.

    Slots are ordered by a hash of the key, so a shard is read in shuffled order. Rows with the same
    key, including null, get the same shard and consecutive slots in unspecified order. Slots come
    from a range-partitioned sort, so neither a large shard nor a hot key ends up in a single task.
    """
    key = F.col(key) if isinstance(key, str) else key
    sort_hash = F.xxhash64(F.lit("slot"), key.cast("string"))
    rows = nest_columns(
        docs, shard=tree.shard_of(key), draw=sort_hash, origin=F.spark_partition_id()
    )
    numbered = number_rows(rows, ["shard", "draw", "origin"])
    shard_offsets = numbered.groupBy("shard").agg(F.min("position").alias("start"))
    # Safe to broadcast: the offsets have only one row per shard.
    with_offsets = numbered.join(F.broadcast(shard_offsets), "shard")
    return unnest_columns(
        with_offsets, "shard", slot=F.col("position") - F.col("start")
    )


def _select_child_by_straw(key_hash: Column, children: Column) -> Column:
    def compute_straw(child: Column) -> Column:
        uniform = (
            F.shiftrightunsigned(F.xxhash64(key_hash, child["name"]), 11) + 1
        ) / 2.0**53
        return F.struct(F.log(uniform) / child["weight"], child["node"].alias("node"))

    return F.array_max(F.transform(children, compute_straw))["node"]
