"""SparkSession setup and helpers. The library also works with a caller-provided session."""

import sys
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark import cloudpickle
from pyspark.sql import SparkSession

# By default, Spark skips skew join optimization if the next operator can reuse the partitioning.
SKEW_JOIN_CONFIG = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}
# By default, Spark keeps a finished job's shuffle files until its plan is garbage-collected.
SHUFFLE_CLEANUP_CONFIG = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def create_local_session(
    cores: int | str = "*",
    memory: str = "8g",
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Create a session tuned for local mode. On a cluster, configure it with ``spark-submit``."""
    defaults = {
        **SKEW_JOIN_CONFIG,
        "spark.driver.memory": memory,
        "spark.sql.shuffle.partitions": "8" if cores == "*" else str(cores),
        # Tariff text compresses about 10x, so even a file of a few megabytes is worth splitting.
        "spark.sql.files.openCostInBytes": "512k",
        # Iterative jobs rerun the same stages, so keep their generated code cached.
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.session.timeZone": "UTC",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName("tradepanel")
    return builder.config(map={**defaults, **(settings or {})}).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_task_count(spark: SparkSession) -> int:
    """Return the task count for stages that adaptive query execution (AQE) cannot size.

    This is the session's shuffle partition count, or one task per core in local mode when that
    setting is unset.
    """
    config_key = "spark.sql.shuffle.partitions"
    if is_local(spark) and spark.conf.get(config_key, None) is None:
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(config_key))


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily apply SQL settings, without overriding any already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, str(settings[key]))
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so executors do not need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
