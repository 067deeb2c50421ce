"""List and read raw files as DataFrames with one row per file.

Spark's file sources skip empty files and names starting with ``_`` or ``.``, which are valid
inputs here. The executors therefore list and read the files directly.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradepanel.session import register_pickle_by_value, get_task_count
from tradepanel.storage.locations import Location
from tradepanel.storage.scratch import create_small_table
from tradepanel.storage.task_files import resolve_file_system

register_pickle_by_value(__name__)

# A null size marks a directory that has not been listed yet.
_LISTING_SCHEMA = "path string, size long"
# Number of directory levels to repartition across tasks. Deeper levels are listed recursively.
_REPARTITIONED_LEVELS = 2
_BATCH_BYTES = 8 * 1024 * 1024


def list_csv_files(spark: SparkSession, path: str) -> DataFrame:
    """List the ``file_path`` of every file under ``path`` that ends in uppercase ``CSV``."""
    return _list_files(spark, path, ("CSV",)).select(F.col("path").alias("file_path"))


def read_csv_files(paths_df: DataFrame) -> DataFrame:
    """Read the listed files as text, using the ``tariff_files`` schema."""
    repartitioned_df = paths_df.select("file_path").repartition(
        get_task_count(paths_df.sparkSession), "file_path"
    )
    files_df = repartitioned_df.mapInArrow(
        _read_file_batches, "file_path string, content binary"
    )
    return files_df.withColumn(
        "content", F.make_valid_utf8(F.col("content").cast("string"))
    )


def read_csv_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read the CSV files under ``path``, using the ``tariff_files`` schema."""
    return read_csv_files(list_csv_files(spark, path))


def list_archives(spark: SparkSession, path: str) -> DataFrame:
    """List the ``archive_path`` and ``size`` of each ZIP file at or under ``path``."""
    return _list_files(spark, path, (".zip", ".ZIP")).withColumnRenamed(
        "path", "archive_path"
    )


def _list_files(spark: SparkSession, path: str, endings: tuple[str, ...]) -> DataFrame:
    root = Location(spark, path)
    if not root.exists():
        raise FileNotFoundError(f"{root} does not exist")
    listing_df = create_small_table(spark, _LISTING_SCHEMA, [(str(root), None)])
    for _ in range(_REPARTITIONED_LEVELS):
        listing_df = listing_df.mapInArrow(
            partial(_list_path_batches, endings=endings, recursive=False),
            _LISTING_SCHEMA,
        )
        # Rows are tiny but expensive to process, so AQE must not coalesce these partitions.
        listing_df = listing_df.repartition(get_task_count(spark), "path")
    return listing_df.mapInArrow(
        partial(_list_path_batches, endings=endings, recursive=True), _LISTING_SCHEMA
    )


def _list_path_batches(
    batches: Iterable[pa.RecordBatch], endings: tuple[str, ...], recursive: bool
) -> Iterator[pa.RecordBatch]:
    """Pass file rows through and expand each directory row into its entries."""
    for batch in batches:
        yield batch.drop_null()
        for location in batch["path"].filter(batch["size"].is_null()).to_pylist():
            file_system, base_path = resolve_file_system(location)
            entries = [file_system.get_file_info(base_path)]
            if not entries[0].is_file:
                entries = file_system.get_file_info(
                    fs.FileSelector(base_path, recursive=recursive)
                )
            rows = [
                {
                    "path": location + entry.path.removeprefix(base_path),
                    "size": entry.size,
                }
                for entry in entries
                if (entry.path.endswith(endings) if entry.is_file else not recursive)
            ]
            yield pa.RecordBatch.from_pylist(rows, batch.schema)


def _read_file_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for location in (
        file_path for batch in batches for file_path in batch["file_path"].to_pylist()
    ):
        file_system, path = resolve_file_system(location)
        with file_system.open_input_file(path) as file:
            buffer.append({"file_path": location, "content": file.read()})
        buffered_bytes += len(location) + len(buffer[-1]["content"])
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer)
