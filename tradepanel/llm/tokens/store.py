"""Parquet storage for token ids, with one row per document and the ids in a list column.

Files are range-partitioned and sorted by document id, with small, indexed row groups and pages.
Readers can therefore load lengths without the tokens, or look up documents by id or by position in
the token stream, without a full scan.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Literal

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradepanel.llm.common.arrays import slice_batches
from tradepanel.llm.common.rows import select_id_and_text
from tradepanel.llm.common.shared import share
from tradepanel.llm.tokens.encoder import Encoder
from tradepanel.session import SHUFFLE_CLEANUP_CONFIG, default_settings
from tradepanel.storage.locations import Location

# A document's tokens span offsets [``first``, ``stop``) within its ``part`` (one part per file).
_DOCUMENT_SCHEMA = "doc_id long, part int, first long, stop long, tokens array<int>"
_PART_SCHEMA = "part int, part_start long, part_tokens long"


@dataclass(frozen=True)
class StorageLayout:
    """Parquet writer settings for a token store.

    With ``dictionary`` encoding, the bit width depends on the number of distinct ids in the row
    group. ``delta`` encoding stores bit-packed differences, so a page can be read without the row
    group's dictionary. A page is limited by ``page_bytes`` and ``page_rows``, and is the smallest
    unit that a selective read fetches.
    """

    encoding: Literal["dictionary", "delta"] = "dictionary"
    row_group_bytes: int = 16 << 20
    page_bytes: int = 256 << 10
    page_rows: int = 128
    compression: str = "zstd"

    def __post_init__(self) -> None:
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError("the encoding must be dictionary or delta")

    def writer_options(self) -> dict[str, object]:
        return {
            "compression": self.compression,
            # The v2 writer delta-encodes integers when dictionary encoding is disabled.
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#tokens.list.element": self.encoding
            == "dictionary",
            # Fits a million distinct ids, so the writer never falls back from dictionary encoding.
            "parquet.dictionary.page.size": 4 << 20,
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            # Document lengths vary too much to estimate page sizes from earlier rows.
            "parquet.page.size.check.estimate": False,
            "parquet.page.size.row.check.min": 4,
            "parquet.page.size.row.check.max": 64,
        }


class TokenStore:
    """A directory of tokenized documents that together form a single token stream.

    Reads return ``doc_id``, ``start`` (the offset in the stream), ``n_tokens`` and ``tokens``. A
    null or empty text contains only the end token. Null ids sort last. Rows with duplicate ids are
    all kept, ordered by a hash of their text. Other input columns are not stored.
    """

    def __init__(self, spark: SparkSession, path: str):
        root = Location(spark, path)
        self._spark = spark
        self._documents = root / "documents"
        self._parts = root / "parts"

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        encoder: Encoder,
        path: str,
        layout: StorageLayout = StorageLayout(),
    ) -> "TokenStore":
        """Tokenize ``docs`` into a new store, which is complete once its parts table is written."""
        spark = docs.sparkSession
        store = cls(spark, path)
        shared_encoder = share(spark, encoder)

        def encode_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            partition_id = pa.scalar(TaskContext.get().partitionId(), pa.int32())
            n_written = 0
            for batch in slice_batches(batches):
                token_ids = shared_encoder.value.encode(batch["text"])
                offsets = token_ids.offsets() + n_written
                n_written = n_written + len(token_ids.values)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "part": pa.repeat(partition_id, len(batch)),
                        "first": offsets[:-1],
                        "stop": offsets[1:],
                        "tokens": token_ids.to_arrow(),
                    }
                )

        # The last sort key lets exact duplicates spread across range partitions, limiting skew.
        df = select_id_and_text(docs).withColumn("origin", F.spark_partition_id())
        df = df.orderBy(F.asc_nulls_last("doc_id"), F.xxhash64("text"), "origin")
        writer = df.mapInArrow(encode_partition, _DOCUMENT_SCHEMA).write.options(
            **layout.writer_options()
        )
        with default_settings(spark, SHUFFLE_CLEANUP_CONFIG):
            writer.parquet(str(store._documents))

        # The unpartitioned window is safe because there is only one row per file.
        parts = store._stored().groupBy("part").agg(F.max("stop").alias("part_tokens"))
        part_start = F.sum("part_tokens").over(Window.orderBy("part")) - F.col(
            "part_tokens"
        )
        parts.withColumn("part_start", part_start).write.parquet(str(store._parts))
        return store

    def documents(self) -> DataFrame:
        """Return all documents. Filters on ``doc_id`` are pushed down to skip row groups and pages."""
        return self._placed(self._stored())

    def lengths(self) -> DataFrame:
        """Return all documents without reading the ``tokens`` column."""
        return self.documents().drop("tokens")

    def between(self, start: int, stop: int) -> DataFrame:
        """Return the documents that overlap the token range [``start``, ``stop``)."""
        overlap_start = F.greatest("part_start", F.lit(start))
        overlap_stop = F.least(F.col("part_start") + F.col("part_tokens"), F.lit(stop))
        overlapping_parts = self._part_table().where(overlap_start < overlap_stop)
        part = F.struct("part", "part_start")
        min_part, max_part = overlapping_parts.agg(F.min(part), F.max(part)).first()
        if min_part is None:
            return self.documents().limit(0)
        # Compare stored columns with literals so the predicate can be pushed down to page indexes.
        predicate = F.col("part").between(min_part.part, max_part.part)
        predicate &= (F.col("part") > min_part.part) | (
            F.col("stop") > start - min_part.part_start
        )
        predicate &= (F.col("part") < max_part.part) | (
            F.col("first") < stop - max_part.part_start
        )
        return self._placed(self._stored().where(predicate))

    def _stored(self) -> DataFrame:
        return self._spark.read.schema(_DOCUMENT_SCHEMA).parquet(
            self._documents.as_pattern()
        )

    def _part_table(self) -> DataFrame:
        if not (self._parts / "_SUCCESS").exists():
            raise FileNotFoundError(
                f"{self._parts} is missing, so the store is not complete"
            )
        return self._spark.read.schema(_PART_SCHEMA).parquet(self._parts.as_pattern())

    def _placed(self, stored_df: DataFrame) -> DataFrame:
        start = F.col("part_start") + F.col("first")
        length = F.col("stop") - F.col("first")
        # Safe to broadcast: with one row per file, the table is smaller than Spark's file listing.
        joined_df = stored_df.join(F.broadcast(self._part_table()), "part")
        return joined_df.select(
            "doc_id", start.alias("start"), length.alias("n_tokens"), "tokens"
        )
