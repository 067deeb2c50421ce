"""Input table schemas, path resolution and readers."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from tradepanel.operators.columns import clean_names, require_columns
from tradepanel.schema import REVISION_COLUMNS, TARIFF_FIELDS
from tradepanel.sources.raw_files import list_archives, read_csv_folder
from tradepanel.storage.locations import Location
from tradepanel.storage.scratch import empty_table
from tradepanel.storage.value_folders import VISIBLE_FILES_GLOB, scan_folders

INPUT_TABLES: dict[str, dict[str, str]] = {
    "tariff_lines": {
        "file_path": "string",
        "line_no": "bigint",
        "received_at": "timestamp_ntz",
        **dict.fromkeys(TARIFF_FIELDS, "string"),
    },
    "tariff_files": {"file_path": "string", "content": "string"},
    "tariff_archives": {"archive_path": "string", "content": "binary"},
    "treaty_dyads": {
        "year": "int",
        "country1": "string",
        "country2": "string",
        "at_least_one_valid_treaty": "int",
        "recorded_at": "timestamp_ntz",
    },
    "trade_flows": {
        "aggregate_level": "int",
        "trade_flow": "string",
        "year": "int",
        "reporter_iso": "string",
        "reporter_code": "bigint",
        "partner_iso": "string",
        "commodity_code": "string",
        "trade_value_usd": "bigint",
    },
    "country_names": {"country_iso": "string", "country_name_english": "string"},
    "country_aliases": {"folded_name": "string", "country_iso": "string"},
    "country_codes": {"country_code": "bigint", "iso3_digit_alpha": "string"},
    "hs_concordance": dict.fromkeys(REVISION_COLUMNS.values(), "string"),
}

# The two panels and the audit can be built without these columns.
OPTIONAL_COLUMNS = {
    "line_no",
    "received_at",
    "rate_note",
    "recorded_at",
    "partner_iso",
    "commodity_code",
    "trade_value_usd",
}

_CSV_OPTIONS = {
    "header": True,
    "multiLine": True,
    "escape": '"',
    "nullValue": "NA",
    "enforceSchema": False,
}
_RAW_FILE_READERS = {"tariff_files": read_csv_folder, "tariff_archives": list_archives}


class Inputs:
    """Lazy access to the input tables of a run.

    A table is read from the path passed under its name, or otherwise from ``<name>.parquet``,
    ``<name>.csv`` or the directory ``<name>`` under ``root``. Paths ending in ``.csv`` are read as
    CSV and all others as Parquet. ``tariff_files`` and ``tariff_archives`` are read as raw files
    unless their path ends in ``.parquet``.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, **paths: str):
        unknown_tables = sorted(set(paths) - set(INPUT_TABLES))
        if unknown_tables:
            raise ValueError(f"unknown input tables: {', '.join(unknown_tables)}")
        self.spark = spark
        self._root = root
        self._paths = {name: str(path).rstrip("/") for name, path in paths.items()}

    def has(self, name: str) -> bool:
        """Return whether the table has an explicit path or exists under the root."""
        return self._find(name) is not None

    def path(self, name: str) -> str:
        path = self._find(name)
        if path is None:
            raise FileNotFoundError(
                f"input table {name} has no path and is not in {self._root}"
            )
        return path

    def is_raw_files(self, name: str) -> bool:
        """Return whether the table is supplied as raw files rather than Parquet."""
        return name in _RAW_FILE_READERS and not self.path(name).endswith(".parquet")

    def check(self, names: Iterable[str]) -> None:
        """Raise if any of the tables is missing or lacks a required column.

        For a partitioned table, only one partition is validated.
        """
        for name in dict.fromkeys(names):
            self._open_checked(
                name, _get_first_partition_values(Location(self.spark, self.path(name)))
            )

    def table(self, name: str, **filters: object) -> DataFrame:
        """Read a table, validate its columns and cast them to their declared types.

        Extra columns pass through. ``filters`` are equality filters on column values. Filters on
        the leading partition columns prune the other ``key=value`` directories before listing.
        """
        df = self._open_checked(name, filters)
        column_types = INPUT_TABLES[name]
        if mismatched_cols := _find_type_mismatches(df, column_types):
            df = df.withColumns(
                {
                    column: F.col(column).cast(column_types[column])
                    for column in mismatched_cols
                }
            )
        for column, value in filters.items():
            df = df.where(F.col(column) == value)
        return df

    def stream(self, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
        """Read a Parquet table as a stream, picking up files as they are added.

        The stream uses the table's declared schema, so the directory may initially be empty.
        """
        path = self.path(name)
        reader = self.spark.readStream
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        # By default, Spark ignores files a week older than the newest, which can skip copied files.
        reader = reader.option("maxFileAge", "36500d")
        source = Location(self.spark, path)
        if not source.is_folder() or source.glob(VISIBLE_FILES_GLOB):
            # Validate existing files, since a missing column would silently be read as null.
            self.check([name])
        if not source.is_folder():
            # The file stream source accepts a single file only as a glob pattern.
            path = f"{path[:-1]}[{path[-1]}]"
        return reader.schema(_get_schema_ddl(name)).parquet(path)

    def _find(self, name: str) -> str | None:
        if name not in self._paths and self._root is not None:
            root = Location(self.spark, self._root)
            candidates = (
                root / f"{name}{suffix}" for suffix in (".parquet", ".csv", "")
            )
            location = next(
                (candidate for candidate in candidates if candidate.exists()), None
            )
            if location is not None:
                self._paths[name] = str(location)
        return self._paths.get(name)

    def _open_checked(self, name: str, filters: dict) -> DataFrame:
        if self.is_raw_files(name):
            return _RAW_FILE_READERS[name](self.spark, self.path(name))
        required_cols = [
            column for column in INPUT_TABLES[name] if column not in OPTIONAL_COLUMNS
        ]
        df = clean_names(self._open(name, filters))
        return require_columns(df, required_cols, f"{name} at {self.path(name)}")

    def _open(self, name: str, filters: dict) -> DataFrame:
        path = self.path(name)
        if path.lower().endswith(".csv"):
            return self.spark.read.csv(path, **_CSV_OPTIONS)
        root = Location(self.spark, path)
        if keys := list(_get_first_partition_values(root)):
            return self._open_partitioned(root, keys, INPUT_TABLES[name], filters)
        if (root / "_SUCCESS").exists() and not root.glob(VISIBLE_FILES_GLOB):
            return empty_table(self.spark, _get_schema_ddl(name))
        return self.spark.read.parquet(path)

    def _open_partitioned(
        self,
        root: Location,
        keys: list[str],
        column_types: dict[str, str],
        filters: dict,
    ) -> DataFrame:
        scan_dir = root
        for key in keys:
            if key not in filters or not (scan_dir / f"{key}={filters[key]}").exists():
                break
            scan_dir = scan_dir / f"{key}={filters[key]}"
        reader = self.spark.read.option("basePath", str(root))
        df = scan_folders(self.spark, reader, [str(scan_dir)])
        # Partition type inference reads numeric-looking values as numbers, dropping leading zeros.
        mismatched_keys = set(_find_type_mismatches(df, column_types)) & set(keys)
        if not mismatched_keys:
            return df
        fields = [
            (
                StructField(f.name, DataType.fromDDL(column_types[f.name]))
                if f.name in mismatched_keys
                else f
            )
            for f in df.schema
        ]
        return scan_folders(
            self.spark, reader.schema(StructType(fields)), [str(scan_dir)]
        )


def _get_schema_ddl(name: str) -> str:
    return ", ".join(
        f"{column} {dtype}" for column, dtype in INPUT_TABLES[name].items()
    )


def _find_type_mismatches(df: DataFrame, column_types: dict[str, str]) -> list[str]:
    return [
        column
        for column, dtype in df.dtypes
        if column_types.get(column, dtype) != dtype
    ]


def _get_first_partition_values(root: Location) -> dict[str, str]:
    """Return the partition columns and values of a dataset's first ``key=value`` path."""
    partition_values = {}
    while root.is_folder() and (children := root.glob(f"{VISIBLE_FILES_GLOB}=*")):
        key, _, value = children[0].partition("=")
        partition_values[key], root = value, root / children[0]
    return partition_values
