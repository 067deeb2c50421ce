"""A versioned table in which each load replaces whole row groups without rewriting the others."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradepanel.operators.joins import semi_join
from tradepanel.storage.stored_table import StoredTable


class VersionedTable:
    """An append-only table that stores each load as a new version, in the ``edition`` column.

    The ``index`` table maps each combination of ``group_keys`` to its current version, and reads
    join against it. It is written last, so rows from a failed load are never visible. Both tables
    are partitioned by the first group key.
    """

    def __init__(self, spark: SparkSession, path: str, group_keys: Sequence[str]):
        self.rows = StoredTable(spark, f"{path}/rows", group_keys[:1])
        self.index = StoredTable(spark, f"{path}/index", group_keys[:1])
        self._group = group_keys

    def replace(self, index_df: DataFrame, df: DataFrame) -> None:
        """Replace the groups in ``index_df``, a scratch table of new index entries, with ``df``."""
        if self.index.is_empty() or not index_df.isEmpty():
            version = F.lit(self.rows.append_count())
            self.rows.append(df.withColumn("edition", version))
            self.index.upsert(index_df.withColumn("edition", version), self._group)

    def read(self) -> DataFrame:
        """Return the current rows of every group."""
        return self._current().drop("edition")

    def compact(self) -> None:
        """Rewrite the current rows as a single load, so reads no longer scan old versions."""
        self.rows.compact(self._current())
        self.index.compact()

    def _current(self) -> DataFrame:
        return semi_join(self.rows.read(), self.index.read(), [*self._group, "edition"])
