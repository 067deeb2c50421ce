"""Item-by-item comparison of the entries of given owner pairs.

Joining each pair to its owners' entries would shuffle one row per pair and item. Instead, pairs are
hash-partitioned into grid cells and items into slices, both sized from the data. Each task handles
one cell and one slice. It receives an owner's entries once, however many of the cell's pairs
include that owner, and returns one row per pair.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tradepanel.session import register_pickle_by_value
from tradepanel.storage.scratch import materialize

register_pickle_by_value(__name__)

_METRIC_TYPES = {"n_shared": "long", "n_equal": "long", "total_gap": "double"}


def compare_pairs(
    pairs: DataFrame,
    entries: DataFrame,
    group_keys: Sequence[str],
    tolerance: float = 0.0,
    pairs_per_task: int = 50_000,
    entries_per_task: int = 250_000,
) -> DataFrame:
    """Compute ``n_shared``, ``n_equal`` and ``total_gap`` for each pair that shares an item.

    Within each ``group_keys`` group, ``pairs`` must be unique on (``src``, ``dst``) and ``entries``
    must have one ``value`` per (``owner``, ``item``). A gap is the absolute difference of the two
    values, or 0 if within ``tolerance``. ``entries`` is read twice, so it should be materialized.
    """
    group_keys = list(group_keys)
    pairs = materialize(pairs.select(*group_keys, "src", "dst"), "pairs")
    grid_width = F.ceil(F.sqrt(F.count("*") / pairs_per_task))
    n_slices = F.ceil(2 * F.col("n_entries") / F.col("side") / entries_per_task)
    grids = (
        pairs.groupBy(*group_keys)
        .agg(grid_width.alias("side"))
        .join(
            entries.groupBy(*group_keys).agg(F.count("*").alias("n_entries")),
            group_keys,
        )
        .select(*group_keys, "side", n_slices.alias("slices"))
    )
    cell = _hash_bucket("src", "side") * F.col("side") + _hash_bucket("dst", "side")
    cell_pairs = pairs.join(materialize(grids, "grids"), group_keys).withColumn(
        "cell", cell
    )
    pair_owners = F.explode(F.array("src", "dst"))
    cell_owners = cell_pairs.select(
        *group_keys, "cell", "slices", pair_owners.alias("owner")
    ).distinct()

    task_keys = [*group_keys, "cell", "slice"]
    slice_ids = F.explode(F.sequence(F.lit(0), F.col("slices") - 1))
    task_pairs = cell_pairs.withColumn("slice", slice_ids).select(
        *task_keys, "src", "dst"
    )
    task_entries = (
        entries.join(materialize(cell_owners, "cells"), [*group_keys, "owner"])
        .withColumn("slice", _hash_bucket("item", "slices"))
        .select(*task_keys, "owner", "item", "value")
    )
    schema = StructType(list(pairs.schema))
    for name, data_type in _METRIC_TYPES.items():
        schema.add(name, data_type)
    return (
        task_pairs.groupBy(*task_keys)
        .cogroup(task_entries.groupBy(*task_keys))
        .applyInPandas(
            lambda left, right: _compare_pair_group(left, right, tolerance), schema
        )
        .groupBy(*pairs.columns)
        .agg(*(F.sum(name).alias(name) for name in _METRIC_TYPES))
    )


def _hash_bucket(column: str, n_buckets_col: str) -> Column:
    return F.pmod(F.xxhash64(column), F.col(n_buckets_col))


def _compare_pair_group(
    pairs: pd.DataFrame, entries: pd.DataFrame, tolerance: float
) -> pd.DataFrame:
    rows_by_owner = entries.groupby("owner").indices
    pairs = pairs[pairs["src"].isin(rows_by_owner) & pairs["dst"].isin(rows_by_owner)]
    item_codes, distinct_items = pd.factorize(entries["item"])
    values = entries["value"].to_numpy()
    dst_owners = pairs["dst"].to_numpy()
    n_shared, n_equal = np.zeros((2, len(pairs)), dtype=np.int64)
    total_gap = np.zeros(len(pairs))
    src_values = np.full(len(distinct_items), np.nan)
    for src, pair_indices in pairs.groupby("src").indices.items():
        src_rows = rows_by_owner[src]
        dst_blocks = [rows_by_owner[dst] for dst in dst_owners[pair_indices]]
        dst_rows = np.concatenate(dst_blocks)
        offsets = np.cumsum([0, *map(len, dst_blocks[:-1])])
        src_values[item_codes[src_rows]] = values[src_rows]
        gaps = np.abs(src_values[item_codes[dst_rows]] - values[dst_rows])
        src_values[item_codes[src_rows]] = np.nan
        n_shared[pair_indices] = np.add.reduceat(~np.isnan(gaps), offsets)
        n_equal[pair_indices] = np.add.reduceat(gaps <= tolerance, offsets)
        total_gap[pair_indices] = np.add.reduceat(
            np.where(gaps > tolerance, gaps, 0), offsets
        )
    metrics = pairs.assign(n_shared=n_shared, n_equal=n_equal, total_gap=total_gap)
    return metrics[n_shared > 0].drop(columns=["cell", "slice"])
