"""Parse and clean raw tariff records into typed rows."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tradepanel.functions.codes import fix_legacy_iso, reporter_from_filename
from tradepanel.functions.numbers import to_double, to_int, parse_as_type
from tradepanel.functions.text import text_or_null
from tradepanel.operators.columns import (
    clean_names,
    map_columns_by_type,
    move_to_front,
    columns_except,
    require_columns,
)
from tradepanel.operators.reshape import union_by_name
from tradepanel.schema import (
    FIRST_YEAR,
    INTEGER_FIELDS,
    MEASURES,
    PROVENANCE_COLUMNS,
    REQUIRED_FIELDS,
)

NUMBER_PARSERS = {
    **dict.fromkeys(INTEGER_FIELDS, to_int),
    **dict.fromkeys(MEASURES, to_double),
}

_COLUMN_ORDER = (
    "nomen_code",
    "reporter_iso3",
    *INTEGER_FIELDS,
    "product_code",
    *MEASURES,
)


def parse_tariffs(raw_df: DataFrame) -> DataFrame:
    """Trim strings, parse numeric fields and derive ``reporter_iso3`` from the file name.

    ``raw_df`` must have the tariff fields as strings, named by CSV header or in snake case, and a
    ``file_path`` or ``file_name`` column. Extra columns are trimmed and kept. No rows are dropped.
    """
    renamed_df = clean_names(raw_df)
    if "file_path" not in renamed_df.columns:
        renamed_df = renamed_df.withColumnRenamed("file_name", "file_path")
    require_columns(
        renamed_df, ("file_path", *REQUIRED_FIELDS), "the table of tariff records"
    )
    trimmed_df = map_columns_by_type(
        renamed_df, StringType, text_or_null, (*PROVENANCE_COLUMNS, *NUMBER_PARSERS)
    )
    typed_df = trimmed_df.withColumns(
        {
            **{name: parse(F.col(name)) for name, parse in NUMBER_PARSERS.items()},
            "reporter_iso3": reporter_from_filename(F.col("file_path")),
        }
    )
    provenance_cols = [name for name in PROVENANCE_COLUMNS if name in typed_df.columns]
    return move_to_front(typed_df, *provenance_cols, *_COLUMN_ORDER)


def clean_tariffs(raw_df: DataFrame, first_year: int = FIRST_YEAR) -> DataFrame:
    """Return parsed records from ``first_year`` on, dropping those with a missing or invalid year."""
    return parse_tariffs(raw_df).where(F.col("year") >= first_year)


def type_extra_columns(cleaned_df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast extra columns to the given SQL types. Invalid values and missing columns become null."""
    if reserved_cols := sorted(set(types) & {*PROVENANCE_COLUMNS, *_COLUMN_ORDER}):
        raise ValueError(f"{', '.join(reserved_cols)} cannot be given another type")
    source_cols = {
        name: F.col(name) if name in cleaned_df.columns else F.lit(None)
        for name in types
    }
    typed_cols = {
        name: parse_as_type(col.cast("string"), types[name])
        for name, col in source_cols.items()
    }
    return cleaned_df.withColumns(typed_cols)


def with_current_reporter(cleaned_df: DataFrame) -> DataFrame:
    """Replace ``reporter_iso3`` with ``reporter_iso``, mapping legacy ISO codes to current ones."""
    current_iso = fix_legacy_iso(F.col("reporter_iso3"))
    return cleaned_df.withColumn("reporter_iso", current_iso).drop("reporter_iso3")


def union_distinct_sources(
    sources: Mapping[str, DataFrame], first_year: int = FIRST_YEAR
) -> DataFrame:
    """Union, clean and deduplicate raw sources, with per-source row counts in ``n_from_<source>``."""
    raw_df = union_by_name(
        source_df.withColumnRenamed("file_name", "file_path").withColumn(
            "source_no", F.lit(index)
        )
        for index, source_df in enumerate(map(clean_names, sources.values()))
    )
    cleaned_df = clean_tariffs(raw_df, first_year)
    source_counts = [
        F.count_if(F.col("source_no") == index).alias(f"n_from_{name}")
        for index, name in enumerate(sources)
    ]
    return cleaned_df.groupBy(
        *columns_except(cleaned_df, (*PROVENANCE_COLUMNS, "source_no"))
    ).agg(*source_counts)
