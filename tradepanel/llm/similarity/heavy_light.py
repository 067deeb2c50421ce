"""Size-aware overlap set similarity join (Deng, Tao and Li, SIGMOD 2018).

Two similar sets share two prefix elements. Light sets, which have few index entries, enumerate
their element pairs and join with other light sets on those pairs, regardless of posting list
length. Heavy sets have too many element pairs, so they scan the single-element posting lists for
both light and heavy sets instead. Every light/heavy boundary finds the same pairs, so the one with
the lowest cost is used.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradepanel.llm.similarity.prefix_index import (
    Threshold,
    contested,
    generate_candidate_pairs,
)
from tradepanel.storage.scratch import materialize

# Cost of counting, joining and shuffling one element pair, relative to scanning one posting.
SUBSET_COST = 32
# Sets with more entries are always heavy. This bounds the pairs per set and the cost table size.
MAX_LIGHT_ENTRIES = 256


def heavy_light_pairs(
    entries: DataFrame, threshold: Threshold, boundary: int | None = None
) -> DataFrame:
    """Generate candidate pairs, treating sets with at most ``boundary`` entries as light."""
    entries = materialize(contested(entries), "contested")
    # Sets that can match on a single shared element must scan; element pairs would miss them.
    requires_two_shared = threshold.least_overlap(F.max("size")) > 1
    scan_length = F.when(F.col("inside"), F.col("outsiders")).otherwise(
        F.col("length") - 1
    )
    set_costs = entries.groupBy("set_id").agg(
        F.when(requires_two_shared, F.count("*")).alias("load"),
        F.sum(scan_length).alias("scan_cost"),
    )
    if boundary is None:
        boundary = find_optimal_boundary(set_costs)
    light_sets = set_costs.where(F.col("load") <= boundary).select("set_id", "load")
    entries = entries.join(light_sets, "set_id", "left").withColumn(
        "scan", F.isnull("load")
    )
    single_entries = materialize(
        entries.drop("load").withColumn("weight", F.lit(1)), "singles"
    )
    pair_entries = contested(
        _enumerate_element_pairs(single_entries.where(~F.col("scan")))
    )
    pair_entries = pair_entries.withColumns({"scan": F.lit(True), "weight": F.lit(2)})
    return generate_candidate_pairs(single_entries.unionByName(pair_entries), threshold)


def find_optimal_boundary(set_costs: DataFrame) -> int:
    """Return the ``load`` cutoff at which pair enumeration saves the most over ``scan_cost``."""
    load = F.col("load")
    savings = F.col("scan_cost") - SUBSET_COST * load * (load - 1) / 2
    savings_by_load = (
        set_costs.where(load <= MAX_LIGHT_ENTRIES).groupBy("load").agg(F.sum(savings))
    )
    best_boundary = 0
    max_savings = 0.0
    total_savings = 0.0
    for boundary, marginal_savings in sorted(savings_by_load.collect()):
        total_savings += marginal_savings
        if total_savings > max_savings:
            best_boundary = boundary
            max_savings = total_savings
    return best_boundary


def _enumerate_element_pairs(entries: DataFrame) -> DataFrame:
    by_set = entries.groupBy("set_id", "size", "group").agg(
        F.sort_array(F.collect_list(F.struct("key", "reach"))).alias("own")
    )
    exploded = by_set.select("*", F.posexplode("own").alias("place", "b"))
    pairs = exploded.select(
        "*", F.explode(F.slice("own", 1, F.col("place"))).alias("a")
    )
    pair_key = F.xxhash64("a.key", "b.key")
    max_overlap = F.least("a.reach", "b.reach")
    return pairs.select(
        pair_key.alias("key"), "set_id", "size", max_overlap.alias("reach"), "group"
    )
