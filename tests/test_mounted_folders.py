from datetime import date, datetime
from decimal import Decimal

import pyarrow.parquet as pq

from tests.support import row_multiset, list_file_mtimes, overridden, table
from tradepanel.storage import datasets
from tradepanel.storage.mounted_folders import write_mounted

KEYS = ["year", "reporter"]


def test_nested_partitions_match_spark_layout_without_sidecar_files(spark, tmp_path):
    schema = "year int, reporter string, day date, at timestamp_ntz, "
    schema += "share decimal(9, 2), notes array<string>"
    values = date(2015, 3, 31), datetime(2015, 3, 31, 12), Decimal("1.25"), ["a", None]
    reporters = [None, "", "007", "a/b=%41", "é *[?]{:}#'^\\\"\t"]
    df = table(
        spark, schema, [(year, r, *values) for year in (2002, None) for r in reporters]
    )
    published_dir = tmp_path / "ours"
    reference_dir = tmp_path / "theirs"
    datasets.publish(df, published_dir, datasets.PartitionSpec(KEYS))
    df.write.partitionBy(*KEYS).parquet(str(reference_dir))

    def list_partition_dirs(root):
        return {path.relative_to(root) for path in root.glob("*/*")}

    assert list_partition_dirs(published_dir) == list_partition_dirs(reference_dir)
    assert {file.suffix for file in published_dir.glob("*/*/*")} == {".parquet"}
    stored_df = datasets.read_dataset(spark, published_dir)
    expected_df = (
        spark.read.schema(df.schema).parquet(str(reference_dir)).select(df.columns)
    )
    assert sorted(map(str, stored_df.collect())) == sorted(
        map(str, expected_df.collect())
    )


def test_partition_files_span_arrow_batches_and_task_retries_are_idempotent(
    spark, tmp_path
):
    df = spark.range(100, numPartitions=2).selectExpr(
        "id", "id % 2 year", "id % 3 reporter"
    )
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        for _ in range(2):
            write_mounted(df, f"file:{tmp_path}", KEYS)
    assert (
        len(list_file_mtimes(tmp_path)) == 12
        and pq.read_table(tmp_path).num_rows == 100
    )
    assert row_multiset(spark.read.parquet(str(tmp_path))) == row_multiset(df)
