"""Schema-driven helpers for selecting, reordering and renaming columns."""

from collections.abc import Callable, Collection, Iterable, Mapping
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tradepanel.functions.text import snake_case_name


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""


def require_columns(
    df: DataFrame, required: Iterable[str], table_name: str
) -> DataFrame:
    """Return ``df`` unchanged, or fail fast with an error listing every missing column."""
    missing = [name for name in required if name not in df.columns]
    if missing:
        raise MissingColumnsError(
            f"{table_name} lacks the required columns: {', '.join(missing)}"
        )
    return df


def clean_names(df: DataFrame) -> DataFrame:
    """Rename all columns to snake case, suffixing duplicates with ``_2``, ``_3`` and so on."""
    names: list[str] = []
    for column in df.columns:
        name = snake_case_name(column) or "x"
        if name in names:
            name = next(f"{name}_{n}" for n in count(2) if f"{name}_{n}" not in names)
        names.append(name)
    return df if names == df.columns else df.toDF(*names)


def columns_except(df: DataFrame, excluded: Collection[str]) -> list[str]:
    """Return the column names of ``df`` that are not in ``excluded``, in schema order."""
    return [name for name in df.columns if name not in excluded]


def move_to_front(df: DataFrame, *columns: str) -> DataFrame:
    """Move the given columns to the front, preserving the order of the rest."""
    return df.select(*columns, *columns_except(df, columns))


def select_range(df: DataFrame, first: str, last: str) -> DataFrame:
    """Select columns ``first`` through ``last``, in reverse order if ``last`` comes earlier."""
    names = require_columns(df, (first, last), "the table").columns
    start, end = names.index(first), names.index(last)
    return df.select(
        names[start : end + 1] if start <= end else names[end : start + 1][::-1]
    )


def map_columns_by_type(
    df: DataFrame,
    data_type: type[DataType],
    transform: Callable[[Column], Column],
    skip: Collection[str] = (),
) -> DataFrame:
    """Apply ``transform`` to every column of type ``data_type``, except those in ``skip``."""
    columns = [
        f.name
        for f in df.schema
        if isinstance(f.dataType, data_type) and f.name not in skip
    ]
    return df.withColumns({name: transform(F.col(name)) for name in columns})


def filter_by_values(df: DataFrame, filters: Mapping[str, object]) -> DataFrame:
    """Filter to rows whose columns equal the given values. Filters set to None are ignored."""
    for name, value in filters.items():
        if value is not None:
            df = df.where(F.col(name) == value)
    return df
