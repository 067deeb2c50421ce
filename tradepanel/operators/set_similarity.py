"""Find pairs of sets with high Jaccard similarity using MinHash LSH, avoiding a cross join."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradepanel.operators.joins import salted_join
from tradepanel.operators.pair_comparison import compare_pairs
from tradepanel.storage.scratch import materialize


def find_similar_sets(
    entries: DataFrame,
    group_keys: Sequence[str],
    threshold: float,
    miss_rate: float = 1e-4,
) -> DataFrame:
    """Find each group's pairs (``src`` < ``dst``) with exact ``similarity`` >= ``threshold``.

    ``entries`` must have distinct (``owner``, ``item``) rows. Identical sets are deduplicated, so
    they are compared once and always found. MinHash banding then generates candidates, which are
    verified exactly. A pair right at the threshold is missed with probability ``miss_rate``.
    """
    if not 0 < threshold < 1:
        raise ValueError("the threshold must lie between 0 and 1")
    group_keys = list(group_keys)
    entries = materialize(entries.select(*group_keys, "owner", "item"), "entries")
    sets = materialize(_group_identical_sets(entries, group_keys), "sets")
    canonical_sets = sets.where(F.col("owner") == F.col("original"))
    entries = entries.join(canonical_sets, [*group_keys, "owner"], "left_semi")

    candidates = _find_candidate_pairs(entries, group_keys, threshold, miss_rate)
    overlaps = compare_pairs(
        candidates, entries.withColumn("value", F.lit(0.0)), group_keys
    )
    for side in ("src", "dst"):
        sizes = canonical_sets.select(*group_keys, "owner", "size").toDF(
            *group_keys, side, f"{side}_size"
        )
        overlaps = overlaps.join(sizes, [*group_keys, side])
    jaccard = F.col("n_shared") / (
        F.col("src_size") + F.col("dst_size") - F.col("n_shared")
    )
    similar_pairs = overlaps.where(jaccard >= threshold).select(
        *group_keys, "src", "dst", jaccard
    )
    self_pairs = canonical_sets.where(F.col("n_copies") > 1).select(
        *group_keys, "owner", "original", F.lit(1.0)
    )
    pairs = similar_pairs.union(self_pairs).toDF(
        *group_keys, "src", "dst", "similarity"
    )
    return _expand_identical_sets(pairs, sets, group_keys)


def _group_identical_sets(entries: DataFrame, group_keys: list[str]) -> DataFrame:
    """Map each owner to ``original``, the lowest owner of equal size and 128-bit fingerprint."""
    fingerprint = F.array(
        *(F.bit_xor(F.xxhash64(F.lit(seed), "item")) for seed in (1, 2))
    )
    sets = entries.groupBy(*group_keys, "owner").agg(
        F.count("*").alias("size"), fingerprint.alias("fingerprint")
    )
    dedup_keys = [*group_keys, "size", "fingerprint"]
    canonical_sets = sets.groupBy(*dedup_keys).agg(
        F.min("owner").alias("original"), F.count("*").alias("n_copies")
    )
    return sets.join(canonical_sets, dedup_keys).drop("fingerprint")


def _find_candidate_pairs(
    entries: DataFrame, group_keys: list[str], threshold: float, miss_rate: float
) -> DataFrame:
    """Return pairs that share an LSH bucket in any band and whose size ratio meets the threshold."""
    # Choose the band length so that about a quarter of the pairs at the threshold collide per band.
    band_length = min(max(int(math.log(0.25, threshold)), 1), 16)
    n_bands = math.ceil(math.log(miss_rate, 1 - threshold**band_length))
    min_hashes = [F.min(F.xxhash64("seed", F.lit(row))) for row in range(band_length)]
    bands = materialize(
        entries.withColumn("hash", F.xxhash64("item"))
        .withColumn("band", F.explode(F.sequence(F.lit(1), F.lit(n_bands))))
        .withColumn("seed", F.xxhash64("hash", "band"))
        .groupBy(*group_keys, "owner", "band")
        .agg(F.xxhash64(*min_hashes).alias("bucket"), F.count("*").alias("size"))
        .select(*group_keys, "bucket", "owner", "size"),
        "bands",
    )
    bucket_keys = [*group_keys, "bucket"]
    size_cols = ("src_size", "dst_size")
    src_bands = bands.toDF(*bucket_keys, "src", "src_size")
    dst_bands = bands.toDF(*bucket_keys, "dst", "dst_size")
    return (
        salted_join(src_bands, dst_bands, bucket_keys)
        .where(
            (F.col("src") < F.col("dst"))
            & (F.least(*size_cols) / F.greatest(*size_cols) >= threshold)
        )
        .select(*group_keys, "src", "dst")
        .distinct()
    )


def _expand_identical_sets(
    pairs: DataFrame, sets: DataFrame, group_keys: list[str]
) -> DataFrame:
    """Expand pairs of canonical sets into pairs of all the owners they represent."""
    owners = sets.select(*group_keys, "original", "owner")
    src_expanded = pairs.join(
        owners.toDF(*group_keys, "src", "first"), [*group_keys, "src"]
    )
    expanded = salted_join(
        src_expanded, owners.toDF(*group_keys, "dst", "second"), [*group_keys, "dst"]
    )
    return expanded.where(
        (F.col("src") != F.col("dst")) | (F.col("first") < F.col("second"))
    ).select(
        *group_keys,
        F.least("first", "second").alias("src"),
        F.greatest("first", "second").alias("dst"),
        "similarity",
    )
