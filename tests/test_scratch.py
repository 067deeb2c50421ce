from pathlib import Path
from urllib.parse import urlparse

from tradepanel.storage.scratch import (
    promote_to_outer_scope,
    materialize,
    release,
    temporary_scratch,
)


def is_materialized(df) -> bool:
    return Path(urlparse(df.inputFiles()[0]).path).exists()


def test_release_deletes_only_scratch_tables(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/input")
    input_df = spark.read.parquet(f"{tmp_path}/input")
    scratch_df = materialize(input_df, "copy")
    release(input_df, scratch_df.select("id"))
    assert is_materialized(input_df) and is_materialized(scratch_df)
    release(scratch_df, scratch_df)
    assert is_materialized(input_df) and not is_materialized(scratch_df)


def test_promoted_table_is_retained_until_outer_scope_exits(spark):
    with temporary_scratch():
        with temporary_scratch():
            temp_df = materialize(spark.range(1), "dropped")
            promoted_df = promote_to_outer_scope(materialize(temp_df, "kept"))
        assert is_materialized(promoted_df) and not is_materialized(temp_df)
    assert not is_materialized(promoted_df)
