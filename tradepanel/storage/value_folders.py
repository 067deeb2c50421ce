"""Parquet datasets whose partition directories are named by value only, as in ``2002/usa/``.

Spark only discovers Hive-style ``key=value`` partitions, so partition columns are derived from
directory depth instead. Nulls are stored in the ``NULL`` directory. Values are percent-encoded if
they would be unsafe in a path, hidden from readers (a leading ``_`` or ``.``) or mistaken for null.
"""

from collections.abc import Iterable
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tradepanel.session import default_settings, get_task_count
from tradepanel.storage.locations import Location
from tradepanel.storage.scratch import empty_table

NULL_FOLDER = "NULL"
VISIBLE_FILES_GLOB = "[!_.]*"


def folder_name(value: object) -> str:
    """Encode a partition value as a directory name."""
    if value is None:
        return NULL_FOLDER
    name = quote(str(value), safe="")
    if name == NULL_FOLDER or name.startswith(("_", ".")):
        return f"%{ord(name[0]):02X}{name[1:]}"
    return name


def read_value_folders(
    spark: SparkSession,
    path: str,
    partition_schema: StructType | str,
    *,
    only: Iterable | None = None,
    file_schema: StructType | None = None,
) -> DataFrame:
    """Read a dataset with value-only partition directories, regardless of which tool wrote it.

    ``partition_schema`` defines one column per directory level, from the top down, such as
    ``"year int, reporter_iso string"``. ``only`` restricts listing and reading to the given
    top-level values. A later filter on a partition column also prunes files, but after listing.
    """
    partition_schema = (
        StructType.fromDDL(partition_schema)
        if isinstance(partition_schema, str)
        else partition_schema
    )
    root = Location(spark, path)
    top_dirs = root.glob(VISIBLE_FILES_GLOB)
    if only is not None:
        top_dirs = sorted(set(top_dirs) & set(map(folder_name, only)))
    subdir_globs = [VISIBLE_FILES_GLOB] * (len(partition_schema) - 1)
    reader = spark.read.option("recursiveFileLookup", True)
    if not top_dirs:
        data_schema = (
            reader.parquet(root.as_pattern()).schema
            if file_schema is None
            else file_schema
        )
        return empty_table(spark, StructType([*partition_schema, *data_schema]))
    if file_schema is not None:
        reader = reader.schema(file_schema)
    leaf_globs = [
        "/".join([(root / top_dir).as_pattern(), *subdir_globs]) for top_dir in top_dirs
    ]
    df = scan_folders(spark, reader, leaf_globs)
    partition_columns = [
        _partition_value_from_path(height=len(partition_schema) - depth)
        .cast(field.dataType)
        .alias(field.name)
        for depth, field in enumerate(partition_schema)
    ]
    return df.select(*partition_columns, "*")


def scan_folders(
    spark: SparkSession, reader: DataFrameReader, folders: list[str]
) -> DataFrame:
    """Read many Parquet directories, listing them with the default task count, not a task each."""
    listing_config = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": get_task_count(
            spark
        )
    }
    with default_settings(spark, listing_config):
        return reader.parquet(*folders)


def _partition_value_from_path(height: int) -> Column:
    """Decode the partition value from the directory ``height`` levels above each row's file."""
    path_suffix = F.substring_index(F.col("_metadata.file_path"), "/", -(height + 1))
    segment = F.substring_index(path_suffix, "/", 1)
    # The path is a URI, so a percent sign in the directory name is itself encoded.
    dir_name = F.replace(segment, F.lit("%25"), F.lit("%"))
    decoded = F.try_url_decode(F.replace(dir_name, F.lit("+"), F.lit("%2B")))
    return F.when(~segment.contains("%") & (segment != NULL_FOLDER), segment).when(
        segment != NULL_FOLDER, F.coalesce(decoded, dir_name)
    )
