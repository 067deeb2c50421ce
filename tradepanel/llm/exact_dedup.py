"""Exact deduplication that resolves heavy hitters before the shuffle to avoid skew.

Misra-Gries summaries find candidate heavy-hitter digests. The candidates are counted exactly and
the surviving row for each is broadcast, so their duplicates are resolved map-side. Only the
remaining digests are shuffled, and none of them accounts for more than ``heavy_share`` of the rows.

Texts are duplicates when their SHA-256 digests match; null is treated as empty. The row with the
highest id survives, with null ids ranked lowest. If rows tie, exactly one survives.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradepanel.llm.common.rows import (
    id_and_text_columns,
    materialize_with_row_ids,
    unnest_columns,
    nest_columns,
)
from tradepanel.operators.ordering import first_row_per_key
from tradepanel.storage.scratch import materialize, release

HEAVY_HITTER_SHARE = 0.001


def mark_exact_duplicates(
    docs: DataFrame,
    columns: Sequence[str] | None = None,
    heavy_share: float = HEAVY_HITTER_SHARE,
) -> DataFrame:
    """Return the ``columns`` (default: all) of every row with its deduplication result.

    Adds ``keep_id`` (the id of the surviving row), ``group_size``, ``kept`` (whether this row is
    the survivor) and ``text_sha256``.
    """
    hashed_df = materialize_with_row_ids(_with_digest(docs, columns), "digests")
    marked_df = hashed_df.join(
        F.broadcast(find_heavy_hitter_survivors(hashed_df, heavy_share)),
        "digest",
        "left",
    )
    tail_df = marked_df.where(F.isnull("winner")).select(*hashed_df.columns)
    marked_df = marked_df.where(F.isnotnull("winner")).unionByName(
        tail_df.join(_select_survivors(tail_df), "digest")
    )
    return unnest_columns(
        marked_df,
        keep_id=F.col("winner.doc_id"),
        group_size=F.col("group_size"),
        kept=F.col("row_id") == F.col("winner.row_id"),
        text_sha256=F.lower(F.hex("digest")),
    )


def drop_exact_duplicates(
    docs: DataFrame, heavy_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Deduplicate documents, keeping one row per distinct text."""
    digests_df = materialize_with_row_ids(
        _with_digest(docs, ["doc_id"]).drop("row"), "digests"
    )
    survivors_df = find_heavy_hitter_survivors(digests_df, heavy_share)
    release(digests_df)
    df = _with_digest(docs, None).join(F.broadcast(survivors_df), "digest", "left")
    df = df.where(
        F.isnull("winner") | F.col("doc_id").eqNullSafe(F.col("winner.doc_id"))
    )
    df = df.select("row", "doc_id", "digest")
    return unnest_columns(
        first_row_per_key(df, ["digest"], [F.desc_nulls_last("doc_id")])
    )


def find_heavy_hitter_survivors(df: DataFrame, heavy_share: float) -> DataFrame:
    """Return ``winner`` and ``group_size`` for each duplicated digest above ``heavy_share`` of rows.

    With k counters, the merged summaries undercount a digest by less than 1 / k of the rows. For
    k = 2 / heavy_share, every heavy hitter is therefore among the top k estimates, which bounds the
    size of both broadcasts.
    """
    if not 1e-6 <= heavy_share <= 1:
        raise ValueError("the heavy share must lie between one millionth and 1")
    counters = math.ceil(2 / heavy_share)
    summarize = partial(misra_gries, counters=counters)
    summaries_df = df.select("digest").mapInArrow(
        summarize, "digest binary, count long"
    )
    estimates_df = summaries_df.groupBy("digest").agg(F.sum("count").alias("count"))
    candidates_df = (
        estimates_df.orderBy(F.desc("count"), "digest").limit(counters).select("digest")
    )
    survivors_df = _select_survivors(
        df.join(F.broadcast(candidates_df), "digest", "left_semi")
    )
    is_heavy_hitter = F.col("group_size") > max(heavy_share * df.count(), 1)
    return materialize(survivors_df.where(is_heavy_hitter), "winners")


def misra_gries(
    batches: Iterable[pa.RecordBatch], counters: int
) -> Iterator[pa.RecordBatch]:
    """Yield a summary of up to ``counters`` digests, each undercounted by at most n / (counters + 1).

    Whole batches are merged into the summary at once (Agarwal et al., PODS 2012).
    """
    summary: list[pa.Table] = []
    for batch in batches:
        unit_counts = pa.table(
            {"digest": batch["digest"], "count": np.ones(len(batch), np.int64)}
        )
        merged = pa.concat_tables([*summary, unit_counts]).group_by(
            "digest", use_threads=False
        )
        merged = merged.aggregate([("count", "sum")])
        counts = merged["count_sum"].to_numpy()
        if len(counts) > counters:
            counts = counts - np.partition(counts, -counters - 1)[-counters - 1]
        summary = [
            pa.table({"digest": merged["digest"], "count": counts}).filter(counts > 0)
        ]
    for table in summary:
        yield from table.to_batches()


def _with_digest(docs: DataFrame, columns: Sequence[str] | None) -> DataFrame:
    doc_cols = id_and_text_columns()
    return nest_columns(
        docs,
        columns,
        doc_id=doc_cols["doc_id"],
        digest=F.unhex(F.sha2(doc_cols["text"], 256)),
    )


def _select_survivors(df: DataFrame) -> DataFrame:
    return df.groupBy("digest").agg(
        F.max(F.struct("doc_id", "row_id")).alias("winner"),
        F.count("*").alias("group_size"),
    )
