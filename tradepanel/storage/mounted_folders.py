"""Write thousands of ``key=value`` partition directories to a local or mounted file system.

Without its native library, Hadoop spawns a ``chmod`` process for every directory, file and checksum
it creates there, which takes several times as long as writing a tariff schedule. To avoid that
overhead, tasks write these Parquet files with Arrow.
"""

import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradepanel.session import register_pickle_by_value

register_pickle_by_value(__name__)

HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_CODEC_CONFIG_KEY = "spark.sql.parquet.compression.codec"
_SPARK_ESCAPE_PATTERN = r"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]"""
_ROW_GROUP_BYTES = 32 * 1024 * 1024


def can_write_mounted(df: DataFrame, location: str) -> bool:
    """Return whether a qualified path is local or mounted and Arrow supports the session codec."""
    codec = df.sparkSession.conf.get(_CODEC_CONFIG_KEY).lower()
    return location.startswith("file:") and codec in ("snappy", "gzip", "zstd")


def write_mounted(df: DataFrame, location: str, keys: Sequence[str]) -> None:
    """Write one file per partition of ``df`` and partition directory under ``location``.

    ``location`` must be a new directory with no readers yet. Each file is renamed into place once
    complete, and a retried task writes the same rows to the same file name.
    """
    string_keys = {
        key: F.coalesce(F.col(key).cast("string"), F.lit("")) for key in keys
    }
    root = location.removeprefix("file:")
    codec = df.sparkSession.conf.get(_CODEC_CONFIG_KEY)
    write = partial(_write_batches, root=root, keys=list(keys), codec=codec)
    df.sortWithinPartitions(*keys).withColumns(string_keys).mapInArrow(
        write, "file string"
    ).collect()


def _write_batches(
    batches: Iterable[pa.RecordBatch], root: str, keys: list[str], codec: str
) -> Iterator:
    partition_id = TaskContext.get().partitionId()
    for file_index, (folder, slices) in enumerate(
        groupby(_split_batches_by_key(batches, keys), itemgetter(0))
    ):
        Path(root, folder).mkdir(parents=True, exist_ok=True)
        temp_file = Path(root, f"_draft-{uuid.uuid4().hex}")
        row_groups = _buffer_row_groups(batch for _, batch in slices)
        first_group = next(row_groups)
        options = {
            "compression": codec,
            "store_schema": False,
            "write_page_checksum": True,
        }
        with pq.ParquetWriter(temp_file, first_group.schema, **options) as writer:
            writer.write_table(first_group)
            for row_group in row_groups:
                writer.write_table(row_group)
        temp_file.replace(
            Path(root, folder, f"part-{partition_id:05}-{file_index}.parquet")
        )
    yield from ()


def _split_batches_by_key(
    batches: Iterable[pa.RecordBatch], keys: list[str]
) -> Iterator[tuple]:
    """Yield the partition path and non-key columns of each run of rows with equal keys."""
    for batch in batches:
        run_ends = {
            end
            for key in keys
            for end in pc.run_end_encode(batch[key]).run_ends.to_pylist()
        }
        data_batch = batch.drop_columns(keys)
        for start, end in pairwise([0, *sorted(run_ends)]):
            values = (
                _escape_path_name(batch[key][start].as_py()) or HIVE_DEFAULT_PARTITION
                for key in keys
            )
            segments = (
                f"{_escape_path_name(key)}={value}"
                for key, value in zip(keys, values, strict=True)
            )
            yield "/".join(segments), data_batch[start:end]


def _buffer_row_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    pending, pending_bytes = [], 0
    for batch in batches:
        pending.append(batch)
        pending_bytes += batch.nbytes
        if pending_bytes >= _ROW_GROUP_BYTES:
            yield pa.Table.from_batches(pending)
            pending, pending_bytes = [], 0
    if pending:
        yield pa.Table.from_batches(pending)


def _escape_path_name(text: str) -> str:
    return re.sub(_SPARK_ESCAPE_PATTERN, lambda match: f"%{ord(match[0]):02X}", text)
