"""Helpers for passing input columns through an operator without column name collisions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradepanel.storage.scratch import materialize


def id_and_text_columns() -> dict[str, Column]:
    """Return the ``doc_id`` and ``text`` expressions used by operators, treating null text as empty."""
    return {
        "doc_id": F.col("doc_id").cast("long"),
        "text": F.coalesce("text", F.lit("")),
    }


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, treating null text as empty."""
    return docs.select(*_alias_columns(id_and_text_columns()))


def nest_columns(
    docs: DataFrame, columns: Sequence[str] | None = None, /, **derived: Column
) -> DataFrame:
    """Nest ``columns`` (default: all) in a ``row`` struct and add the ``derived`` columns."""
    passthrough_cols = (
        ["*"]
        if columns is None
        else [f"`{name.replace('`', '``')}`" for name in columns]
    )
    return docs.select(
        F.struct(*passthrough_cols).alias("row"), *_alias_columns(derived)
    )


def unnest_columns(df: DataFrame, /, *kept: str, **derived: Column) -> DataFrame:
    """Flatten ``row`` and append ``kept`` and ``derived``, which replace fields of the same name."""
    result_cols = {name.lower() for name in (*kept, *derived)}
    passthrough_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    fields = (F.col("row").getField(name).alias(name) for name in passthrough_cols)
    return df.select(*fields, *kept, *_alias_columns(derived))


def materialize_with_row_ids(df: DataFrame, label: str) -> DataFrame:
    """Add a ``row_id`` that is unique even for duplicate rows, and materialize to keep it stable."""
    return materialize(df.withColumn("row_id", F.monotonically_increasing_id()), label)


def with_prefix_sum(
    df: DataFrame, value_col: str, group_col: str, order_cols: Sequence[str]
) -> DataFrame:
    """Add ``total_before``, the sum of ``value_col`` over the preceding rows of the same group.

    Rows are range-partitioned evenly, so a large group spans many tasks. Each partition computes a
    local prefix sum and adds the totals of the preceding partitions. ``group_col`` must not be
    null, and ``order_cols`` must have no ties.
    """
    partitioned_df = df.repartitionByRange(group_col, *order_cols).withColumn(
        "range", F.spark_partition_id()
    )
    # Range boundaries are sampled, so materialize the partitions before reading them twice.
    partitioned_df = materialize(partitioned_df, "ranges")
    totals_df = partitioned_df.groupBy(group_col, "range").agg(
        F.sum(value_col).alias(value_col)
    )
    offsets_df = totals_df.select(
        group_col, "range", _before(value_col, [group_col], ["range"]).alias("carried")
    )
    prefix_sum = F.col("carried") + _before(value_col, [group_col, "range"], order_cols)
    return partitioned_df.join(offsets_df, [group_col, "range"]).select(
        *df.columns, prefix_sum.alias("total_before")
    )


def _before(value_col: str, keys: Sequence[str], order_cols: Sequence[str]) -> Column:
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(value_col).over(running_window) - F.col(value_col)


def _alias_columns(columns: dict[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]
