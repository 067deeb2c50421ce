"""Intermediate tables in the shared folder that ``spark.checkpoint.dir`` names."""

import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tradepanel.session import (
    SHUFFLE_CLEANUP_CONFIG,
    SKEW_JOIN_CONFIG,
    default_settings,
    is_local,
)
from tradepanel.storage.locations import Location

_LOCATIONS: WeakKeyDictionary[DataFrame, Location] = WeakKeyDictionary()
# The tables written in each active temporary_scratch scope, from outermost to innermost.
_TEMPORARY_TABLES: ContextVar[tuple[list[Location], ...]] = ContextVar(
    "temporary", default=()
)


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the application's scratch directory, shared by all executors."""
    app_id = spark.sparkContext.applicationId
    return f"{_get_scratch_root(spark)}/tradepanel-{app_id}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a scratch table and return a DataFrame that reads it back.

    The table survives executor loss and truncates the lineage. It also gives the planner accurate
    size statistics, whereas a checkpoint inherits an estimate that compounds with every join in
    an iterative algorithm.
    """
    path = scratch_path(df.sparkSession, label)
    with default_settings(df.sparkSession, SKEW_JOIN_CONFIG | SHUFFLE_CLEANUP_CONFIG):
        df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _LOCATIONS[table] = Location(df.sparkSession, path)
    if scopes := _TEMPORARY_TABLES.get():
        scopes[-1].append(_LOCATIONS[table])
    return table


def release(*tables: DataFrame) -> None:
    """Delete tables returned by :func:`materialize`. They must not be read afterwards.

    Other DataFrames are ignored, so a loop does not need to special-case its initial input.
    """
    for table in tables:
        if (location := _LOCATIONS.pop(table, None)) is not None:
            location.remove()


def materialize_with_metrics(
    df: DataFrame, label: str, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``df`` and return it with aggregate metrics observed during the same write."""
    observation = Observation()
    observed_df = df.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    return materialize(observed_df, label), observation.get


def materialize_with_count(df: DataFrame, label: str) -> tuple[DataFrame, int]:
    """Materialize ``df`` and return it with its row count."""
    table, metrics = materialize_with_metrics(df, label, rows=F.count("*"))
    return table, metrics["rows"]


@contextmanager
def temporary_scratch() -> Iterator[None]:
    """Delete the tables that :func:`materialize` writes in this scope when the scope exits.

    Use this for work that persists its own results. It keeps a long-running stream from filling
    the shared directory. Other scratch tables are retained, as a returned DataFrame may read them.
    """
    locations: list[Location] = []
    token = _TEMPORARY_TABLES.set((*_TEMPORARY_TABLES.get(), locations))
    try:
        yield
    finally:
        _TEMPORARY_TABLES.reset(token)
        for location in locations:
            location.remove()


def promote_to_outer_scope(table: DataFrame) -> DataFrame:
    """Move a table from its :func:`temporary_scratch` scope to the enclosing one, if any.

    The table is then retained when the current scope exits.
    """
    *outer_scopes, current_scope = _TEMPORARY_TABLES.get()
    current_scope.remove(_LOCATIONS[table])
    if outer_scopes:
        outer_scopes[-1].append(_LOCATIONS[table])
    return table


def create_small_table(
    spark: SparkSession, schema: StructType | str, rows: Iterable[tuple]
) -> DataFrame:
    """Create a small DataFrame that has size statistics and needs no Python worker to scan."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame with the given schema."""
    return create_small_table(spark, schema, [])


def _get_scratch_root(spark: SparkSession) -> str:
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="tradepanel-"))
    return context.getCheckpointDir()
