"""Isolate hot keys so that the remaining keys can be processed in a single shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradepanel.session import get_task_count

_BUCKETS_PER_TASK = 8


def split_hot_keys(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key fits in one task and rows whose key may be hot.

    Keys are hashed into a few buckets per task, and only the bucket row counts are collected. All
    keys in a bucket over twice the mean size are treated as hot, so any other key has at most a
    quarter of a task's share of the rows. Counting scans ``df``, so it should be materialized.
    """
    n_buckets = _BUCKETS_PER_TASK * get_task_count(df.sparkSession)
    bucket = F.pmod(F.xxhash64(*keys), F.lit(n_buckets))
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    threshold = 2 * sum(bucket_sizes.values()) / n_buckets
    hot_buckets = [
        bucket_id for bucket_id, size in bucket_sizes.items() if size > threshold
    ]
    is_hot = bucket.isin(hot_buckets) if hot_buckets else F.lit(False)
    return df.where(~is_hot), df.where(is_hot)
