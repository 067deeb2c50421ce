"""Base classes for streaming jobs: reading an input as a stream, checkpointing and resuming."""

from abc import ABC, abstractmethod
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tradepanel.operators.ordering import first_row_per_key
from tradepanel.schema import FIRST_YEAR
from tradepanel.session import default_settings, get_task_count
from tradepanel.sources.inputs import Inputs
from tradepanel.storage.stored_table import StoredTable

# State never expires, so use RocksDB to keep it on disk rather than on the heap.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamingJob(ABC):
    """A job that streams the input table ``source`` and writes its results under ``output_path``.

    The checkpoint is stored there too, so a job restarted on the same path resumes. Spark may then
    replay the last micro-batch, so every job's :meth:`store` must be idempotent.
    """

    source: str
    output_mode = "append"

    def __init__(self, inputs: Inputs, output_path: str, first_year: int = FIRST_YEAR):
        self.inputs = inputs
        self.spark = inputs.spark
        self.output_path = output_path
        self.first_year = first_year

    @abstractmethod
    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations to the source stream."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the transformed stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    @abstractmethod
    def compact(self) -> None:
        """Gather the folders of many small batches into one. The job must not be running."""

    def stream(self, files_per_batch: int | None) -> DataFrame:
        """Build the stream whose micro-batches are passed to :meth:`store`."""
        return self.transform(self.inputs.stream(self.source, files_per_batch))

    def start(
        self, interval: str | None = None, files_per_batch: int | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger ``interval`` like ``"5 minutes"``, or ``availableNow``."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.stream(files_per_batch)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.store)
            .option("checkpointLocation", f"{self.output_path}/_checkpoint")
            .trigger(**trigger)
        )
        shuffle_config = {"spark.sql.shuffle.partitions": get_task_count(self.spark)}
        with default_settings(self.spark, _STATE_STORE_CONFIG | shuffle_config):
            return writer.start()

    def catch_up(self, files_per_batch: int | None = None) -> DataFrame:
        """Process all available input and return the result."""
        self.start(files_per_batch=files_per_batch).awaitTermination()
        return self.result()


class RunningAggregate(StreamingJob):
    """A job whose :meth:`transform` is an aggregation by ``key``.

    Each micro-batch appends only the updated keys to a changelog, so its cost does not grow with
    the state size. The current value of a key is its latest changelog entry.
    """

    key: tuple[str, ...]
    output_mode = "update"

    @cached_property
    def log(self) -> StoredTable:
        return StoredTable(self.spark, f"{self.output_path}/log")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        # Unlike Spark's batch ID, this sequence number keeps increasing if the checkpoint is lost.
        self.log.append(batch_df.withColumn("entry_no", F.lit(self.log.append_count())))

    def result(self) -> DataFrame:
        return self._latest_entries().drop("entry_no")

    def compact(self) -> None:
        self.log.compact(self._latest_entries())

    def _latest_entries(self) -> DataFrame:
        return first_row_per_key(self.log.read(), self.key, [F.desc("entry_no")])
