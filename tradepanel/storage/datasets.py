"""Publish DataFrames as Parquet datasets and read them back.

In addition to the data files, a dataset directory contains:

``_layout.json``
    The schema and partition spec. It also marks the directory as managed by this module.
``_SUCCESS``
    The success marker, written last and containing the build parameters. Without it the dataset
    is considered incomplete, regardless of which partitions exist.
``_replaced/<run>/``
    A backup of the version that a run replaced. Backups are hidden from readers and never
    deleted; retention is up to the dataset owner.

Concurrent writers to the same dataset are not supported.
"""

from __future__ import annotations

import json
import posixpath
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass
from datetime import UTC, datetime
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tradepanel.session import SKEW_JOIN_CONFIG, default_settings
from tradepanel.storage.locations import Location
from tradepanel.storage.mounted_folders import (
    HIVE_DEFAULT_PARTITION,
    can_write_mounted,
    write_mounted,
)
from tradepanel.storage.scratch import empty_table
from tradepanel.storage.value_folders import (
    VISIBLE_FILES_GLOB,
    folder_name,
    read_value_folders,
    scan_folders,
)

BUILT = "built"
SKIPPED = "skipped"

_LAYOUT_FILE = "_layout.json"
_SUCCESS = "_SUCCESS"
_MAX_CONCURRENT_MOVES = 16
_OPEN_FILES_PER_TASK = 8


@dataclass(frozen=True)
class PartitionSpec:
    """Partitioning of a dataset, with one directory level per column in ``by``.

    Directories are named ``year=2002``, or ``2002`` with ``value_only``. ``rebalance`` shuffles
    rows by the partition columns before writing to avoid small files; AQE still splits skewed
    partitions across tasks. With only a few partitions the shuffle can be skipped, in which case
    each task writes to all of them concurrently without sorting its rows.
    """

    by: Sequence[str] = ()
    value_only: bool = False
    rebalance: bool = True


@dataclass(frozen=True)
class _Layout:
    schema: StructType
    folders: PartitionSpec

    def to_json(self) -> str:
        return json.dumps(
            {"schema": self.schema.jsonValue(), "folders": asdict(self.folders)}
        )

    @classmethod
    def from_json(cls, text: str) -> _Layout:
        metadata = json.loads(text)
        return cls(
            StructType.fromJson(metadata["schema"]),
            PartitionSpec(**metadata["folders"]),
        )


def publish(
    df: DataFrame,
    path: str,
    partition_spec: PartitionSpec = PartitionSpec(),
    parameters: Mapping | None = None,
) -> None:
    """Overwrite the dataset at ``path`` with ``df`` and write the success marker.

    The previous version stays readable until all new rows are written.
    """
    write_dataset(df, path, partition_spec)
    (Location(df.sparkSession, path) / _SUCCESS).write_text(
        _serialize_parameters(parameters)
    )


def publish_if_absent(
    spark: SparkSession,
    build_fn: Callable[[], DataFrame],
    path: str,
    partition_spec: PartitionSpec = PartitionSpec(),
    parameters: Mapping | None = None,
) -> str:
    """Publish ``build_fn()`` unless a complete build with the same ``parameters`` exists.

    Returns ``BUILT`` or ``SKIPPED``. When the build is skipped, ``build_fn`` is not called, so its
    inputs are never read.
    """
    if is_built(spark, path, parameters):
        return SKIPPED
    publish(build_fn(), path, partition_spec, parameters)
    return BUILT


def write_dataset(df: DataFrame, path: str, partition_spec: PartitionSpec) -> None:
    """Write the dataset like :func:`publish`, but without the success marker."""
    root = Location(df.sparkSession, path)
    _require_empty_folder(root)
    run_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    staging_dir = root / f"_staging-{run_id}"
    write_parquet(df, str(staging_dir), partition_spec, is_staging=True)

    _back_up_current_version(root, root / "_replaced" / run_id)
    (root / _LAYOUT_FILE).write_text(
        _Layout(df.schema.toNullable(), partition_spec).to_json()
    )
    if partition_spec.value_only and partition_spec.by:
        leaf_dirs = staging_dir.glob("/".join(["*=*"] * len(partition_spec.by)))
        path_mapping = {
            leaf: "/".join(map(_to_value_only_name, leaf.split("/")))
            for leaf in leaf_dirs
        }
    else:
        path_mapping = {name: name for name in staging_dir.glob(VISIBLE_FILES_GLOB)}
    _move_all(staging_dir, root, path_mapping)
    staging_dir.remove()


def write_parquet(
    df: DataFrame, path: str, partition_spec: PartitionSpec, *, is_staging: bool = False
) -> None:
    """Write ``df`` to a new directory, always using Hive-style ``key=value`` partition names.

    A staging directory needs no commit protocol, so tasks may write nested partitions directly.
    """
    settings = dict(SKEW_JOIN_CONFIG)
    if partition_spec.by and partition_spec.rebalance:
        df = df.hint("rebalance", *partition_spec.by)
        # Per-file overhead dominates small writes, so spread even small inputs across all cores.
        settings["spark.sql.adaptive.coalescePartitions.minPartitionSize"] = "4k"
    elif partition_spec.by:
        # By default, Spark sorts each task's input by partition to keep one file open at a time.
        settings["spark.sql.maxConcurrentOutputFileWriters"] = _OPEN_FILES_PER_TASK
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
    with default_settings(df.sparkSession, settings):
        if (
            is_staging
            and partition_spec.rebalance
            and len(partition_spec.by) > 1
            and can_write_mounted(df, path)
        ):
            write_mounted(df, path, partition_spec.by)
        else:
            writer.partitionBy(*partition_spec.by).parquet(path)


def partition_value(key_value_name: str) -> str | None:
    """Parse the value from a Hive-style directory name, such as ``2002`` from ``year=2002``."""
    escaped = key_value_name.partition("=")[2]
    return None if escaped == HIVE_DEFAULT_PARTITION else unquote(escaped)


def is_managed(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` holds a dataset managed by this module, complete or not."""
    return (Location(spark, path) / _LAYOUT_FILE).exists()


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` holds a managed dataset with a success marker."""
    return is_managed(spark, path) and (Location(spark, path) / _SUCCESS).exists()


def is_built(spark: SparkSession, path: str, parameters: Mapping | None = None) -> bool:
    """Return whether the dataset is complete and was published with the given parameters."""
    success_marker = Location(spark, path) / _SUCCESS
    return is_complete(
        spark, path
    ) and success_marker.read_text() == _serialize_parameters(parameters)


def read_dataset(
    spark: SparkSession, path: str, *, only: Iterable | None = None
) -> DataFrame:
    """Read a complete dataset using the schema it was published with.

    ``only`` prunes the read to the given values of the first partition column. As with any Spark
    partition column, empty strings are read back as null.
    """
    if not is_complete(spark, path):
        raise FileNotFoundError(f"{path} holds no complete dataset")
    root = Location(spark, path)
    layout = _Layout.from_json((root / _LAYOUT_FILE).read_text())
    schema = layout.schema
    partition_cols = layout.folders.by
    if only is not None and not partition_cols:
        raise ValueError(f"{path} is not partitioned")
    if layout.folders.value_only and partition_cols:
        partition_schema = StructType([schema[column] for column in partition_cols])
        file_schema = StructType(
            [field for field in schema if field.name not in partition_cols]
        )
        df = read_value_folders(
            spark, path, partition_schema, only=only, file_schema=file_schema
        )
    elif partition_cols:
        df = _read_hive_partitions(spark, root, layout, only)
    else:
        df = spark.read.schema(schema).parquet(root.as_pattern())
    return df.select(*schema.names)


def _read_hive_partitions(
    spark: SparkSession, root: Location, layout: _Layout, only: Iterable | None
) -> DataFrame:
    top_level_dirs = root.glob(f"{layout.folders.by[0]}=*")
    if only is not None:
        selected_names = set(map(folder_name, only))
        top_level_dirs = [
            name
            for name in top_level_dirs
            if _to_value_only_name(name) in selected_names
        ]
    if not top_level_dirs:
        return empty_table(spark, layout.schema)
    subdir_globs = [f"{column}=*" for column in layout.folders.by[1:]]
    reader = spark.read.schema(layout.schema).option("basePath", str(root))
    return scan_folders(
        spark,
        reader,
        [
            "/".join([(root / name).as_pattern(), *subdir_globs])
            for name in top_level_dirs
        ],
    )


def _serialize_parameters(parameters: Mapping | None) -> str:
    return json.dumps(dict(parameters), sort_keys=True) if parameters else ""


def _require_empty_folder(root: Location) -> None:
    if (root / _LAYOUT_FILE).exists() or not root.exists():
        return
    if not root.is_folder() or root.glob(VISIBLE_FILES_GLOB):
        raise FileExistsError(
            f"{root} holds other files; publish into a folder of its own"
        )


def _back_up_current_version(root: Location, backup_dir: Location) -> None:
    """Move the current version to ``backup_dir``, success marker first and layout file last."""
    for pattern in (_SUCCESS, VISIBLE_FILES_GLOB, _LAYOUT_FILE):
        _move_all(root, backup_dir, {name: name for name in root.glob(pattern)})


def _move_all(source: Location, target: Location, path_mapping: dict[str, str]) -> None:
    for parent in {posixpath.dirname(name) for name in path_mapping.values()}:
        (target / parent).make_folder()
    with ThreadPoolExecutor(_MAX_CONCURRENT_MOVES) as pool:
        futures = [
            pool.submit((source / src).move_to, target / dst)
            for src, dst in path_mapping.items()
        ]
    for future in futures:
        future.result()


def _to_value_only_name(key_value_name: str) -> str:
    return folder_name(partition_value(key_value_name))
