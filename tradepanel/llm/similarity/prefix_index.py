"""Inverted index with prefix filtering for exact Jaccard similarity joins.

With elements ordered by ascending frequency, two sets that must share k elements share two among
their first ``size - k + 2`` (Wang, Li and Feng, SIGMOD 2012). Only these prefixes are indexed,
which keeps frequent elements out of the posting lists without missing any pairs.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradepanel.operators.joins import prevent_broadcast, enable_skew_join
from tradepanel.session import get_task_count
from tradepanel.storage.scratch import materialize, release

# Target rows per salt bucket ("lane"), for both a posting list and the sets that scan it.
LANE_ENTRIES = 128


@dataclass(frozen=True)
class Threshold:
    """A minimum Jaccard similarity, stored as a fraction so that comparisons are exact."""

    numerator: int
    denominator: int

    @classmethod
    def of(cls, similarity: float) -> "Threshold":
        if not 0 < similarity <= 1:
            raise ValueError("the similarity must be above 0 and at most 1")
        return cls(
            *Fraction(similarity).limit_denominator(1_000_000).as_integer_ratio()
        )

    def is_met(self, overlap, union):
        """Check whether ``overlap / union`` meets the threshold, for columns or NumPy arrays."""
        return overlap * self.denominator >= union * self.numerator

    def least_overlap(self, size: Column) -> Column:
        """Return the minimum overlap a set of ``size`` elements needs to meet the threshold."""
        ceil_dividend = size * self.numerator + self.denominator - 1
        return F.call_function("div", ceil_dividend, F.lit(self.denominator))


def build_prefix_index(sets: DataFrame, threshold: Threshold) -> DataFrame:
    """Build and materialize the inverted index for distinct (``set_id``, ``elements``) sets.

    Each entry has the posting list ``key``, the ``set_id`` and ``size``, and ``reach``: an upper
    bound on the overlap if this element is the first or second that two sets share. ``leader`` is
    the list's pivot (its most central set), and ``centrality`` is that set's score.
    """
    prefixes = materialize(_compute_prefixes(sets, threshold), "prefixes")
    max_overlap = F.col("shared") - F.greatest(F.col("place") - 1, F.lit(0))
    entries = prefixes.select("*", F.posexplode("prefix").alias("place", "key"))
    list_stats = entries.groupBy("key").agg(
        F.count("*").alias("length"),
        F.min("size").alias("least_size"),
        F.max_by("set_id", "centrality").alias("leader"),
        F.max("centrality").alias("centrality"),
    )
    entries = entries.select("key", "set_id", "size", max_overlap.alias("reach"))
    entries = prevent_broadcast(entries).join(
        enable_skew_join(list_stats.where(F.col("length") > 1)), "key"
    )
    can_match = _could_match(
        threshold, F.col("reach"), F.col("size"), F.col("least_size")
    )
    entries = materialize(
        entries.where(can_match).drop("length", "least_size"), "entries"
    )
    release(prefixes)
    return entries


def link_to_pivots(
    sets: DataFrame, entries: DataFrame, threshold: Threshold
) -> DataFrame:
    """Link each set (``src``) to the most central set in its posting lists (``dst``), if similar.

    This takes one comparison per set and clusters most of a near-duplicate group around one pivot.
    """
    candidates = entries.groupBy(F.col("set_id").alias("src")).agg(
        F.max_by("leader", "centrality").alias("dst")
    )
    return verify_candidates(
        candidates.where(F.col("src") != F.col("dst")), sets, threshold
    )


def contested(entries: DataFrame) -> DataFrame:
    """Keep the entries of posting lists that span more than one ``group``.

    Adds the list's ``length``, whether the entry is ``inside`` the list's largest group, and the
    number of entries outside that group (``outsiders``).
    """
    group_counts = entries.groupBy("key", "group").agg(F.count("*").alias("members"))
    list_stats = group_counts.groupBy("key").agg(
        F.sum("members").alias("length"),
        F.max(F.struct("members", "group")).alias("largest"),
    )
    list_stats = list_stats.where(F.col("largest.members") < F.col("length"))
    in_largest = F.col("group") == F.col("largest.group")
    num_outside = F.col("length") - F.col("largest.members")
    stat_cols = "length", in_largest.alias("inside"), num_outside.alias("outsiders")
    return (
        prevent_broadcast(entries)
        .join(enable_skew_join(list_stats), "key")
        .select(*entries.columns, *stat_cols)
    )


def generate_candidate_pairs(entries: DataFrame, threshold: Threshold) -> DataFrame:
    """Return the cross-group pairs (``src``, ``dst``) that share enough prefix elements.

    ``entries`` is the output of :func:`contested` plus ``scan`` (whether the entry probes its
    posting list) and ``weight`` (the number of elements its key represents). Sets in a list's
    largest group probe only the entries outside it, which avoids quadratic work within that group.
    Both sides are salted, and each combination of probe and index buckets has its own join key, so
    a long posting list is spread across tasks.
    """
    length = F.col("length")
    num_outside = F.col("outsiders")
    in_largest = F.col("inside")
    index_buckets = F.ceil(
        F.when(in_largest, length - num_outside).otherwise(num_outside) / LANE_ENTRIES
    )
    probe_buckets = F.ceil(
        F.when(in_largest, num_outside).otherwise(length) / LANE_ENTRIES
    )
    payload = F.struct("set_id", "size", "reach", "group", "scan")
    salt = F.xxhash64("set_id")
    join_keys = ["key", "inside", "entry_lane", "reader_lane"]
    num_partitions = get_task_count(entries.sparkSession)
    index_side = (
        entries.withColumn("entry_lane", F.pmod(salt, index_buckets))
        .withColumn("reader_lane", F.explode(F.sequence(F.lit(0), probe_buckets - 1)))
        .select(*join_keys, payload.alias("b"))
    )
    # On the probe side, ``inside`` is overwritten to identify the segment of the list to probe.
    segments = F.when(in_largest, F.lit([False])).otherwise(F.lit([False, True]))
    probe_side = (
        entries.where("scan")
        .withColumn("inside", F.explode(segments))
        .withColumn("reader_lane", F.pmod(salt, probe_buckets))
        .withColumn("entry_lane", F.explode(F.sequence(F.lit(0), index_buckets - 1)))
        .select(*join_keys, "weight", payload.alias("a"))
    )
    # An explicit partition count stops AQE from coalescing the salted partitions.
    joined = prevent_broadcast(probe_side.repartition(num_partitions, *join_keys)).join(
        index_side.repartition(num_partitions, *join_keys), join_keys
    )

    a, b = F.col("a"), F.col("b")
    is_canonical_pair = (a["set_id"] < b["set_id"]) | ~b["scan"]
    can_match = _could_match(
        threshold, F.least(a["reach"], b["reach"]), a["size"], b["size"]
    )
    min_shared = F.when(
        _could_match(threshold, F.lit(1), a["size"], b["size"]), 1
    ).otherwise(2)
    return (
        joined.where((a["group"] != b["group"]) & is_canonical_pair & can_match)
        .groupBy(a["set_id"].alias("src"), b["set_id"].alias("dst"))
        .agg((F.sum("weight") >= F.max(min_shared)).alias("enough"))
        .where("enough")
        .select("src", "dst")
    )


def verify_candidates(
    pairs: DataFrame, sets: DataFrame, threshold: Threshold
) -> DataFrame:
    """Return the pairs (``src``, ``dst``) that meet the threshold, with exact ``similarity``."""
    for side in ("src", "dst"):
        side_sets = sets.select(
            F.col("set_id").alias(side), F.col("elements").alias(f"{side}_set")
        )
        pairs = pairs.join(prevent_broadcast(side_sets), side)
    overlap = F.size(F.array_intersect("src_set", "dst_set")).cast("long")
    union = F.size("src_set") + F.size("dst_set") - overlap
    matches = pairs.where(threshold.is_met(overlap, union))
    return matches.select("src", "dst", (overlap / union).alias("similarity"))


def _compute_prefixes(sets: DataFrame, threshold: Threshold) -> DataFrame:
    """Compute each set's ``prefix``, omitting elements unique to it, which would sort first."""
    size = F.size("elements").cast("long").alias("size")
    postings = sets.select("set_id", size, "elements").withColumn(
        "key", F.explode("elements")
    )
    frequencies = postings.groupBy("key").agg(F.count("*").alias("frequency"))
    shared_postings = prevent_broadcast(postings).join(
        enable_skew_join(frequencies.where(F.col("frequency") > 1)), "key"
    )
    by_set = shared_postings.groupBy("set_id", "size").agg(
        F.count("*").alias("shared"),
        F.sum("frequency").alias("sightings"),
        F.sort_array(F.collect_list(F.struct("frequency", "key"))).alias("ranked"),
    )
    slack = F.col("shared") - threshold.least_overlap(F.col("size"))
    tie_breaker = F.xxhash64("set_id") * 2.0**-83
    return by_set.where(slack >= 0).select(
        "set_id",
        "size",
        "shared",
        (F.col("sightings") / F.col("size") * (1 + tie_breaker)).alias("centrality"),
        F.slice("ranked.key", 1, (slack + 2).cast("int")).alias("prefix"),
    )


def _could_match(
    threshold: Threshold, overlap: Column, size_a: Column, size_b: Column
) -> Column:
    return threshold.is_met(overlap, size_a + size_b - overlap)
