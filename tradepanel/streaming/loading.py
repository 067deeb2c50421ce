"""Streaming jobs that ingest tariff rows into stored tables."""

import math
from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradepanel.functions.codes import reporter_from_filename
from tradepanel.incremental.tariffs import CumulativePanel
from tradepanel.operators.joins import prevent_broadcast
from tradepanel.schema import FIRST_YEAR
from tradepanel.sources.csv_files import (
    count_records,
    scan_csv_files,
    filter_tariff_csv_files,
    with_standard_fields,
)
from tradepanel.sources.inputs import Inputs
from tradepanel.sources.raw_files import list_csv_files, read_csv_files
from tradepanel.storage.scratch import materialize_with_count, temporary_scratch
from tradepanel.storage.stored_table import StoredTable
from tradepanel.streaming.job import StreamingJob
from tradepanel.tariffs.cleaning import clean_tariffs, type_extra_columns


class TariffPanelStream(StreamingJob):
    """Incrementally appends incoming tariff lines to the tariff panel.

    Each micro-batch is deduplicated against the affected buckets of the stored panel.
    Streaming deduplication would have to keep a second copy of the whole panel as state.
    """

    source = "tariff_lines"

    @cached_property
    def panel(self) -> CumulativePanel:
        concordance = self.inputs.table("hs_concordance")
        return CumulativePanel(self.spark, f"{self.output_path}/panel", concordance)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return clean_tariffs(stream_df, self.first_year)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.panel.load(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.panel.read().drop("first_batch")

    def compact(self) -> None:
        self.panel.table.compact()


class CsvIngestStream(StreamingJob):
    """Loads each CSV file's cleaned records into ``rows`` exactly once, tracked in ``ledger``.

    Only the ledger determines which files are new, so losing the checkpoint neither skips nor
    duplicates a file. A stored table has a fixed schema, so ``extra_columns`` and their ``types``
    must be declared up front.
    """

    source = "tariff_files"

    def __init__(
        self,
        inputs: Inputs,
        output_path: str,
        first_year: int = FIRST_YEAR,
        extra_columns: Sequence[str] | None = None,
        types: Mapping[str, str] | None = None,
    ):
        super().__init__(inputs, output_path, first_year)
        self._types = types or {}
        self._fields = with_standard_fields([*(extra_columns or ()), *self._types])
        self._files_per_load: int | None = None

    @cached_property
    def rows(self) -> StoredTable:
        return StoredTable(self.spark, f"{self.output_path}/rows")

    @cached_property
    def ledger(self) -> StoredTable:
        return StoredTable(self.spark, f"{self.output_path}/ledger")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return filter_tariff_csv_files(stream_df)

    def stream(self, files_per_batch: int | None) -> DataFrame:
        """Build the stream, using a rate source purely as a trigger when the input is raw files.

        Spark's file source misses some raw files, so :meth:`store` lists them itself.
        """
        if not self.inputs.is_raw_files(self.source):
            return super().stream(files_per_batch)
        self._files_per_load = files_per_batch
        return self.spark.readStream.load(format="rate-micro-batch", rowsPerBatch=1)

    @temporary_scratch()
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.inputs.is_raw_files(self.source):
            self._load(self._unseen(batch_df))
            return
        files_df = list_csv_files(self.spark, self.inputs.path(self.source))
        new_files_df, file_count = materialize_with_count(
            self._unseen(files_df), "new-files"
        )
        if file_count or self.ledger.is_empty():
            num_loads = max(
                math.ceil(file_count / (self._files_per_load or math.inf)), 1
            )
            for load_index in range(num_loads):
                self._load(
                    read_csv_files(
                        new_files_df.where(
                            F.pmod(F.hash("file_path"), num_loads) == load_index
                        )
                    )
                )

    def result(self) -> DataFrame:
        return self.ledger.read()

    def compact(self) -> None:
        self.rows.compact()
        self.ledger.compact()

    def _unseen(self, files_df: DataFrame) -> DataFrame:
        if self.ledger.is_empty():
            return files_df
        return files_df.join(
            prevent_broadcast(self.ledger.read()), "file_path", "left_anti"
        )

    def _load(self, files_df: DataFrame) -> None:
        # The ledger is written last, so a retry gets the same tag as the rows of a failed attempt.
        tag = self.ledger.append_count()
        prior_attempt_df = self.rows.read_tagged(tag)
        pending_df = files_df
        if prior_attempt_df is not None:
            pending_df = files_df.join(
                prior_attempt_df.select("file_path").distinct(),
                "file_path",
                "left_anti",
            )
        cleaned_df = clean_tariffs(
            scan_csv_files(pending_df, self._fields), self.first_year
        )
        self.rows.append(type_extra_columns(cleaned_df, self._types), tag=tag)

        counts_df = (
            self.rows.read_tagged(tag)
            .groupBy("file_path")
            .agg(F.count("*").alias("n_loaded"))
        )
        entries_df = files_df.select(
            "file_path",
            reporter_from_filename(F.col("file_path")).alias("reporter_iso3"),
            count_records(F.col("content")).alias("n_records"),
        )
        self.ledger.append(
            entries_df.join(counts_df, "file_path", "left").fillna(0, "n_loaded")
        )
