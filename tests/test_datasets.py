import time
from unittest.mock import Mock

import pyarrow as pa
import pyarrow.dataset as ds
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import row_multiset, list_file_mtimes, overridden, table
from tradepanel.storage import datasets
from tradepanel.storage.locations import Location
from tradepanel.storage.scratch import materialize, scratch_path, temporary_scratch
from tradepanel.storage.value_folders import read_value_folders

SCHEMA = "n int, year int, reporter string"
KEYS = ["year", "reporter"]
VALUE_ONLY_LAYOUT = datasets.PartitionSpec(KEYS, value_only=True)
KEY_VALUE_LAYOUT = datasets.PartitionSpec(KEYS)
ROWS = [(1, 2002, "usa"), (2, 2002, None), (3, 2003, "007"), (3, 2003, "007")]
EDGE_CASE_KEYS = [
    "NULL",
    "_x",
    ".x",
    "..",
    "a/b",
    "a b+c",
    "%41",
    "a=b",
    "é*[?]{:}",
    "\\",
]


@pytest.mark.parametrize(
    "folders", [VALUE_ONLY_LAYOUT, KEY_VALUE_LAYOUT, datasets.PartitionSpec()]
)
def test_publish_round_trips_edge_case_partition_values(spark, tmp_path, folders):
    df = table(spark, SCHEMA, ROWS + [(4, None, key) for key in EDGE_CASE_KEYS])
    datasets.publish(df, tmp_path, folders)
    stored_df = datasets.read_dataset(spark, tmp_path)
    assert stored_df.dtypes == df.dtypes
    assert row_multiset(stored_df) == row_multiset(df)


@pytest.mark.parametrize(
    "folders", [VALUE_ONLY_LAYOUT, KEY_VALUE_LAYOUT, datasets.PartitionSpec()]
)
def test_empty_dataset_preserves_schema(spark, tmp_path, folders):
    df = table(spark, SCHEMA, [])
    datasets.publish(df, tmp_path, folders)
    stored_df = datasets.read_dataset(spark, tmp_path)
    assert stored_df.dtypes == df.dtypes and stored_df.isEmpty()


def test_value_only_partitions_are_readable_by_pyarrow(spark, tmp_path):
    datasets.publish(table(spark, SCHEMA, ROWS), tmp_path, VALUE_ONLY_LAYOUT)
    partition_dirs = {
        str(file.parent.relative_to(tmp_path)) for file in tmp_path.rglob("*.parquet")
    }
    assert partition_dirs == {"2002/usa", "2002/NULL", "2003/007"}
    assert ds.dataset(tmp_path).schema.names == ["n"]
    assert (
        ds.dataset(tmp_path, partitioning=KEYS).count_rows(
            filter=ds.field("year") == 2002
        )
        == 2
    )


def test_value_only_partitions_written_by_pyarrow_are_pruned(spark, tmp_path):
    arrow_table = pa.table(
        {"year": [2001, 2002, 2003], "reporter": ["a", "007", "b"], "n": [1, 2, 3]}
    )
    ds.write_dataset(arrow_table, tmp_path, format="parquet", partitioning=KEYS)
    partition_schema = "year int, reporter string"
    full_df = read_value_folders(spark, tmp_path, partition_schema)
    assert read_value_folders(
        spark, tmp_path, partition_schema, only=[1999]
    ).columns == [*KEYS, "n"]
    # Corrupt one year's file so that the reads below fail unless its partition is pruned.
    next(tmp_path.glob("2001/*/*.parquet")).write_text("not parquet")
    assert row_multiset(full_df.where("year = 2003")) == row_multiset([(2003, "b", 3)])
    selected_df = read_value_folders(
        spark, tmp_path, partition_schema, only=[2002, 2030]
    )
    assert row_multiset(selected_df) == row_multiset([(2002, "007", 2)])


@pytest.mark.parametrize("folders", [VALUE_ONLY_LAYOUT, KEY_VALUE_LAYOUT])
def test_reads_only_selected_partitions(spark, tmp_path, folders):
    datasets.publish(table(spark, SCHEMA, ROWS), tmp_path, folders)
    assert row_multiset(
        datasets.read_dataset(spark, tmp_path, only=[2003, 2004])
    ) == row_multiset(ROWS[2:])


def test_publish_replaces_and_archives_previous_version(spark, tmp_path):
    datasets.publish(table(spark, SCHEMA, ROWS), tmp_path, VALUE_ONLY_LAYOUT)
    datasets.publish(table(spark, SCHEMA, ROWS[:1]), tmp_path, VALUE_ONLY_LAYOUT)
    assert row_multiset(datasets.read_dataset(spark, tmp_path)) == row_multiset(
        ROWS[:1]
    )
    assert ds.dataset(tmp_path).count_rows() == 1
    (archived_dir,) = (tmp_path / "_replaced").iterdir()
    assert row_multiset(datasets.read_dataset(spark, archived_dir)) == row_multiset(
        ROWS
    )


def test_failed_write_preserves_previous_version(spark, tmp_path):
    df = table(spark, SCHEMA, ROWS)
    datasets.publish(df, tmp_path, VALUE_ONLY_LAYOUT)
    failing_df = df.repartition(2).where(
        F.assert_true(F.col("n") + F.rand() < 0).isNull()
    )
    with pytest.raises(PySparkException):
        datasets.publish(failing_df, tmp_path, VALUE_ONLY_LAYOUT)
    assert row_multiset(datasets.read_dataset(spark, tmp_path)) == row_multiset(ROWS)


@pytest.mark.parametrize("moves", range(9))
def test_interrupted_publish_recovers_without_mixing_versions(
    spark, tmp_path, monkeypatch, moves
):
    datasets.publish(table(spark, SCHEMA, ROWS), tmp_path, VALUE_ONLY_LAYOUT)
    new_rows = [(n + 10, year, reporter) for n, year, reporter in ROWS]
    original_move_to = Location.move_to
    allowed_moves = iter(range(moves))

    def move_or_fail(source, target):
        if next(allowed_moves, None) is None:
            raise OSError("stopped")
        original_move_to(source, target)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Location, "move_to", move_or_fail)
        datasets.publish(table(spark, SCHEMA, new_rows), tmp_path, VALUE_ONLY_LAYOUT)
    action = datasets.publish_if_absent(
        spark, lambda: table(spark, SCHEMA, new_rows), tmp_path, VALUE_ONLY_LAYOUT
    )
    expected = (
        (datasets.BUILT, row_multiset(new_rows))
        if moves
        else (datasets.SKIPPED, row_multiset(ROWS))
    )
    assert (action, row_multiset(datasets.read_dataset(spark, tmp_path))) == expected


def test_incomplete_dataset_is_unreadable_and_complete_dataset_is_not_rebuilt(
    spark, tmp_path
):
    df = table(spark, SCHEMA, ROWS)
    datasets.write_dataset(df.limit(1), tmp_path, KEY_VALUE_LAYOUT)
    with pytest.raises(FileNotFoundError):
        datasets.read_dataset(spark, tmp_path)
    assert (
        datasets.publish_if_absent(spark, lambda: df, tmp_path, KEY_VALUE_LAYOUT)
        == datasets.BUILT
    )
    mtimes_before = list_file_mtimes(tmp_path)
    assert (
        datasets.publish_if_absent(spark, pytest.fail, tmp_path, KEY_VALUE_LAYOUT)
        == datasets.SKIPPED
    )
    assert list_file_mtimes(tmp_path) == mtimes_before


def test_publish_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "input.CSV").write_text("Year\n")
    with pytest.raises(FileExistsError):
        datasets.publish(table(spark, SCHEMA, ROWS), tmp_path)
    assert list(list_file_mtimes(tmp_path)) == ["input.CSV"]


def test_skewed_partition_is_written_by_multiple_tasks(spark, tmp_path):
    df = spark.range(200_000, numPartitions=8).selectExpr(
        "xxhash64(id) AS n", "2002 AS year"
    )
    with overridden(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "200k"}):
        datasets.publish(
            df, tmp_path, datasets.PartitionSpec(["year"], value_only=True)
        )
    assert len(list(tmp_path.glob("2002/*.parquet"))) > 3


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = Mock(master="yarn", **{"getCheckpointDir.return_value": None})
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(Mock(sparkContext=spark_context, conf={}), "table")


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(checkpoint_dir.removeprefix("file:") in file for file in files)


def test_temporary_scratch_removes_only_tables_materialized_in_scope(spark):
    outer_df = materialize(spark.range(3), "earlier")
    with temporary_scratch():
        inner_df = materialize(outer_df, "inner")
        path = scratch_path(spark, "result")
        datasets.publish(inner_df, path)
    assert not any(Location(spark, file).exists() for file in inner_df.inputFiles())
    assert (
        row_multiset(outer_df)
        == row_multiset(datasets.read_dataset(spark, path))
        == row_multiset(zip(range(3)))
    )


def test_low_cardinality_partitions_are_written_before_input_is_exhausted(
    spark, tmp_path
):
    def append_open_file_count(batches):
        yield (first_batch := next(batches))
        yield from batches
        deadline = time.monotonic() + 30
        while (
            n_files := len(list(tmp_path.rglob("*.parquet")))
        ) < 2 and time.monotonic() < deadline:
            time.sleep(0.1)
        yield pa.record_batch({"n": [-n_files], "side": [2]}, first_batch.schema)

    df = spark.range(50_000, numPartitions=1).selectExpr("id AS n", "id % 2 AS side")
    partition_spec = datasets.PartitionSpec(["side"], value_only=True, rebalance=False)
    datasets.publish(
        df.mapInArrow(append_open_file_count, "n long, side long"),
        tmp_path,
        partition_spec,
    )
    assert row_multiset(
        datasets.read_dataset(spark, tmp_path, only=[2])
    ) == row_multiset([(-2, 2)])
    assert datasets.read_dataset(spark, tmp_path).count() == 50_001
