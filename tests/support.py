"""Helpers for building small inputs and comparing results."""

from collections import Counter
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from io import StringIO
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tradepanel.definitions import build_definition_sql
from tradepanel.schema import REVISION_COLUMNS, TARIFF_FIELDS
from tradepanel.sources.inputs import INPUT_TABLES
from tradepanel.storage.scratch import create_small_table

LINE_SCHEMA = "file_path string, line_no long, received_at timestamp_ntz, " + ", ".join(
    f"{name} string" for name in TARIFF_FIELDS
)
CONCORDANCE_SCHEMA = ", ".join(f"{name} string" for name in REVISION_COLUMNS.values())
DYAD_SCHEMA = (
    "year int, country1 string, country2 string, at_least_one_valid_treaty int"
)
REGISTER_SCHEMA = "country_iso string, country_name_english string"
PAIR_SCHEMA = "year int, country_a string, country_b string, rta int"
RATE_SCHEMA = "year int, reporter_iso string, commodity_code string, rate double"


def table(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    column_names = StructType.fromDDL(schema).names
    tuples = (
        tuple(map(row.get, column_names)) if isinstance(row, dict) else row
        for row in rows
    )
    return create_small_table(spark, schema, tuples)


def tariff_lines(spark: SparkSession, *lines: dict) -> DataFrame:
    """Create synthetic raw tariff lines. Each dict overrides fields of a default H4 line."""
    defaults = {
        "file_path": "in/MFN_H4_USA_2012.CSV",
        "received_at": datetime(2013, 1, 1),
        "nomen_code": "H4",
        "year": "2012",
        "product_code": "010121",
        "simple_average": "5",
    }
    rows = (
        {**defaults, "line_no": line_no, **line}
        for line_no, line in enumerate(lines, 1)
    )
    return table(spark, LINE_SCHEMA, rows)


def row_multiset(rows) -> Counter:
    """Count the occurrences of each row, as a tuple, in a DataFrame or an iterable."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


@contextmanager
def overridden(
    spark: SparkSession, settings=(), *, no_broadcast=False, no_coalescing=False
):
    """Temporarily override Spark settings, mostly to make small inputs behave like large ones."""
    settings = dict(settings)
    if no_broadcast:
        settings["spark.sql.autoBroadcastJoinThreshold"] = "-1"
    if no_coalescing:
        settings["spark.sql.adaptive.coalescePartitions.enabled"] = "false"
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan of a DataFrame as printed by ``explain``."""
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()


def list_file_mtimes(directory) -> dict[str, int]:
    """Map the relative path of every file under a directory to its modification time."""
    files = (path for path in Path(directory).rglob("*") if path.is_file())
    return {str(path.relative_to(directory)): path.stat().st_mtime_ns for path in files}


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run SQL in DuckDB, with the input tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def get_reference_rows(name: str, data_dir: str) -> list[dict]:
    return run_sql(build_definition_sql(name), data_dir).to_pylist()


def assert_same_table(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order. Floats are compared with a tolerance."""
    actual = actual.toArrow()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-9, err_msg=name
            )
        elif not actual_col.equals(expected_col):
            value_pairs = zip(
                actual_col.to_pylist(), expected_col.to_pylist(), strict=True
            )
            mismatch_index = next(
                index
                for index, (left, right) in enumerate(value_pairs)
                if left != right
            )
            assert (
                actual.slice(mismatch_index, 1).to_pylist()
                == expected.slice(mismatch_index, 1).to_pylist()
            )


def _sort_table(arrow_table: pa.Table) -> pa.Table:
    fields_floats_last = sorted(
        arrow_table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return arrow_table.take(
        pc.sort_indices(
            arrow_table, [(field.name, "ascending") for field in fields_floats_last]
        )
    )
