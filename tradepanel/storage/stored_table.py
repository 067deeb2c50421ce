"""A Parquet table maintained by incremental loads.

Overwriting partitions in place can lose data if a job fails midway. Instead, each load is a regular
Spark write to a new directory, such as ``load=000003-replace/year=2005/``, and is committed only
once Spark writes the ``_SUCCESS`` marker. Data files are never modified or deleted, so a failed
load can simply be rerun. A table supports one writer at a time.
"""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tradepanel.operators.joins import anti_join, semi_join, prevent_broadcast
from tradepanel.storage.datasets import PartitionSpec, partition_value, write_parquet
from tradepanel.storage.locations import Location
from tradepanel.storage.scratch import empty_table, materialize, materialize_with_count
from tradepanel.storage.value_folders import scan_folders

# A batch with up to this many keys may be broadcast, which avoids shuffling the stored rows.
MAX_BROADCAST_KEYS = 200_000
DEFAULT_BUCKETS = 16

_SCHEMA_FILE = "_schema.json"


class StoredTable:
    """A Parquet table at ``path``. Rows with the same key must be in the same partition.

    The table is partitioned by the ``partition_by`` columns, which should have low cardinality.
    Within those, ``bucket_by`` hashes a high-cardinality column into a fixed number of buckets.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        bucket_by: str | None = None,
        buckets: int = DEFAULT_BUCKETS,
    ):
        self._spark = spark
        self._root = Location(spark, path)
        # The column name includes the bucket count, so a table cannot be opened with a wrong count.
        bucket_id = F.pmod(F.hash(bucket_by), F.lit(buckets)) if bucket_by else None
        self._bucket = {f"bucket_of_{buckets}": bucket_id} if bucket_by else {}
        self._partition_by = [*partition_by, *self._bucket]
        self._folders_of_load: dict[str, list[str]] = {}

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Return the current rows, pruned to the partitions present in ``near`` if it is given."""
        folders = self.current_folders()
        if near is not None and self._partition_by:
            near = near.withColumns(self._bucket)
            partitions_df = near.select(
                *(F.col(key).cast("string") for key in self._partition_by)
            )
            partitions = set(map(tuple, partitions_df.distinct().collect()))
            folders = [
                folder
                for folder in folders
                if _parse_partition_values(folder) in partitions
            ]
        return self._scan(folders)

    def read_groups(self, rows: DataFrame, group_keys: Sequence[str]) -> DataFrame:
        """Return the current rows that match any of ``rows`` on ``group_keys``."""
        groups_df = materialize(rows.select(*group_keys).distinct(), "groups")
        return semi_join(self.read(near=groups_df), groups_df, group_keys)

    def read_tagged(self, tag: int) -> DataFrame | None:
        """Return the rows appended with ``tag``, or None if no committed load has that tag."""
        loads = self._finished_loads(f"append{tag}")
        return self._scan(self._folders_of(loads)) if loads else None

    def is_empty(self) -> bool:
        """Return whether the table has no committed data directories."""
        return not self.current_folders()

    def append_count(self) -> int:
        """Return the number of committed appends."""
        return len(self._finished_loads("append*"))

    def append(self, rows: DataFrame, *, tag: int | None = None) -> None:
        """Append rows. Multiple loads may share the same ``tag``."""
        self._load(rows, "append" if tag is None else f"append{tag}")

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the partitions present in ``rows``, or the whole table if unpartitioned."""
        self._load(rows, "replace")

    def missing(
        self, rows: DataFrame, key: Sequence[str], within: Sequence[str] = ()
    ) -> DataFrame:
        """Return the rows whose key is not in the table yet, using null-safe equality.

        ``within`` lists low-cardinality columns on which rows with the same key always match. If
        given, only stored rows that match the batch on those columns are shuffled for the join.
        """
        if self.is_empty():
            return rows
        rows = materialize(rows, "incoming")
        stored_df = self.read_groups(rows, within) if within else self.read(near=rows)
        if 2 * len(key) < len(rows.columns):
            # Join on a narrow key alone, and shuffle full rows only if there are duplicates.
            matched_df = semi_join(stored_df.select(*key), prevent_broadcast(rows), key)
            duplicates_df, duplicate_count = materialize_with_count(
                matched_df, "repeated"
            )
            return (
                anti_join(rows, prevent_broadcast(duplicates_df), key)
                if duplicate_count
                else rows
            )
        # Prefix the join key with a hash, so the sort rarely has to compare the wide key itself.
        rows, stored_df = (
            df.withColumn("_hash", F.xxhash64(*key)) for df in (rows, stored_df)
        )
        return anti_join(rows, prevent_broadcast(stored_df), ["_hash", *key]).drop(
            "_hash"
        )

    def insert_missing(
        self, rows: DataFrame, key: Sequence[str], within: Sequence[str] = ()
    ) -> None:
        """Append the :meth:`missing` rows without rewriting existing data."""
        self.append(self.missing(rows, key, within))

    def newer_versions(
        self, rows: DataFrame, key: Sequence[str], version: Sequence[str]
    ) -> DataFrame:
        """Return each key in ``rows`` with its latest ``version``, if newer than any stored one.

        Version columns are compared in the given order. The result is backed by a scratch table.
        """

        def get_max_versions(df: DataFrame, alias: str) -> DataFrame:
            return df.groupBy(*key).agg(F.max(F.struct(*version)).alias(alias))

        incoming_df = materialize(get_max_versions(rows, "offered"), "offered")
        if not self.is_empty():
            stored_df = get_max_versions(self.read(near=incoming_df), "stored")
            joined_df = incoming_df.join(
                prevent_broadcast(stored_df), list(key), "left"
            )
            is_newer = F.col("stored").isNull() | (F.col("offered") > F.col("stored"))
            incoming_df = materialize(joined_df.where(is_newer), "newer")
        return incoming_df.select(*key, "offered.*")

    def upsert(self, rows: DataFrame, key: Sequence[str]) -> None:
        """Insert ``rows``, replacing any stored rows with the same key.

        Only the affected partitions are rewritten. ``rows`` is read several times, so it should be
        a scratch table.
        """
        if self.is_empty():
            self.append(rows)
        elif row_count := rows.count():
            updates_df = (
                rows if row_count <= MAX_BROADCAST_KEYS else prevent_broadcast(rows)
            )
            self.replace(
                anti_join(self.read(near=rows), updates_df, key).unionByName(rows)
            )

    def compact(self, rows: DataFrame | None = None) -> None:
        """Rewrite the current rows, or ``rows``, as one load. Reads then skip all earlier loads."""
        self._load(self.read() if rows is None else rows, "whole")

    def current_folders(self) -> list[str]:
        """Return the directories of the current snapshot, relative to the table path."""
        loads = self._finished_loads()
        start = max(
            (i for i, load in enumerate(loads) if load.endswith("-whole")), default=0
        )
        by_partition: dict[str, list[str]] = {}
        for folder in self._folders_of(loads[start:]):
            load, _, partition = folder.partition("/")
            if load.endswith("-replace"):
                by_partition[partition] = []
            by_partition.setdefault(partition, []).append(folder)
        return sorted(folder for folders in by_partition.values() for folder in folders)

    def superseded_folders(self) -> list[str]:
        """Return the directories superseded by later loads, for use by a retention policy."""
        return sorted(
            set(self._folders_of(self._finished_loads())) - set(self.current_folders())
        )

    def _finished_loads(self, load_type: str = "*") -> list[str]:
        markers = self._root.glob(f"load=*-{load_type}/_SUCCESS")
        return sorted(
            (marker.partition("/")[0] for marker in markers), key=_parse_load_number
        )

    def _folders_of(self, loads: list[str]) -> list[str]:
        """Return the directories of ``loads`` in load order, caching each load's listing."""
        for load in set(loads) - set(self._folders_of_load):
            self._folders_of_load[load] = self._root.glob(
                load + "/*=*" * len(self._partition_by)
            )
        return [folder for load in loads for folder in self._folders_of_load[load]]

    def _scan(self, folders: list[str]) -> DataFrame:
        schema = self._schema()
        if schema is None:
            raise FileNotFoundError(f"nothing has been loaded into {self._root}")
        if not set(self._partition_by) <= set(schema.names):
            raise ValueError(
                f"{self._root} is not divided by {', '.join(self._partition_by)}"
            )
        if not folders:
            return empty_table(self._spark, schema).drop(*self._bucket)
        reader = self._spark.read.schema(schema).option("basePath", str(self._root))
        paths = [(self._root / folder).as_pattern() for folder in folders]
        return (
            scan_folders(self._spark, reader, paths)
            .select(*schema.names)
            .drop(*self._bucket)
        )

    def _load(self, rows: DataFrame, load_type: str) -> None:
        rows = rows.withColumns(self._bucket)
        stored_schema = self._schema()
        if stored_schema is None:
            (self._root / _SCHEMA_FILE).write_text(rows.schema.toNullable().json())
        elif _get_column_types(stored_schema) != _get_column_types(rows.schema):
            raise ValueError(
                f"{self._root} holds {stored_schema.simpleString()}, not {rows.schema.simpleString()}"
            )
        load_number = (
            max(map(_parse_load_number, self._root.glob("load=*")), default=0) + 1
        )
        folder = self._root / f"load={load_number:06d}-{load_type}"
        write_parquet(rows, str(folder), PartitionSpec(self._partition_by))

    def _schema(self) -> StructType | None:
        file = self._root / _SCHEMA_FILE
        return (
            StructType.fromJson(json.loads(file.read_text())) if file.exists() else None
        )


def _parse_load_number(load: str) -> int:
    return int(load.removeprefix("load=").partition("-")[0])


def _parse_partition_values(folder: str) -> tuple[str | None, ...]:
    return tuple(map(partition_value, folder.split("/")[1:]))


def _get_column_types(schema: StructType) -> dict[str, str]:
    return {field.name: field.dataType.simpleString() for field in schema}
