"""Test that each stream matches its SQL definition across micro-batches, failures and restarts."""

import random
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import assert_same_table, row_multiset, run_sql, tariff_lines
from tradepanel.definitions import build_definition_sql
from tradepanel.sources.inputs import Inputs
from tradepanel.storage.stored_table import StoredTable
from tradepanel.streaming import loading, monitors

JOBS = {
    "stream_tariff_panel": loading.TariffPanelStream,
    "stream_csv_ingest": loading.CsvIngestStream,
    "stream_treaty_status": monitors.TreatyStatusStream,
    "stream_reporter_audit": monitors.ReporterAuditStream,
    "stream_delivery_windows": monitors.DeliveryMonitorStream,
    "stream_rate_revisions": monitors.RateRevisionStream,
}


def crash_after_first_write(job, monkeypatch) -> None:
    """Run a job and make it fail after its first write, before the checkpoint is committed."""
    original_append = StoredTable.append

    def append_then_fail(*args, **kwargs):
        original_append(*args, **kwargs)
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(StoredTable, "append", append_then_fail)
        job.catch_up()


@pytest.mark.parametrize("name", JOBS)
def test_job_resumes_without_data_loss_or_duplicates(
    spark, odd_dir, tmp_path, monkeypatch, name
):
    source = JOBS[name].source
    input_dir = tmp_path / "inbox.parquet"
    rows = pq.read_table(f"{odd_dir}/{source}.parquet")
    shuffled_indices = random.Random(1).sample(range(len(rows)), len(rows))
    input_dir.mkdir()

    def write_part_and_create_job(part: int):
        pq.write_table(
            rows.take(shuffled_indices[part::3]), input_dir / f"{part}.parquet"
        )
        return JOBS[name](
            Inputs(spark, odd_dir, **{source: input_dir}), f"{tmp_path}/out"
        )

    write_part_and_create_job(0).catch_up()
    crash_after_first_write(write_part_and_create_job(1), monkeypatch)
    job = write_part_and_create_job(2)
    expected = run_sql(build_definition_sql(name), odd_dir)
    assert_same_table(job.catch_up(files_per_batch=1), expected)
    job.compact()
    assert_same_table(job.catch_up(), expected)


def test_unrevised_rates_are_logged_only_if_they_may_revert_a_revision(spark, tmp_path):
    input_dir = tmp_path / "inbox.parquet"
    input_dir.mkdir()
    job = monitors.RateRevisionStream(
        Inputs(spark, tariff_lines=input_dir), f"{tmp_path}/out"
    )

    def ingest_rates(year: int, *rates: tuple):
        metadata = {
            "file_path": f"{year}/MFN_H4_USA_2012.CSV",
            "received_at": datetime(year, 1, 1),
        }
        lines = (
            metadata | {"product_code": code, "simple_average": rate}
            for code, rate in rates
        )
        raw_df = tariff_lines(spark, *lines)
        pq.write_table(raw_df.union(raw_df).toArrow(), input_dir / f"{year}.parquet")
        return row_multiset(
            job.catch_up().select("product_code", "first_rate", "latest_rate")
        )

    first_batch = [
        ("undone", "5"),
        ("undone", "6"),
        ("same", "5"),
        ("same", "5"),
        ("late", "5"),
    ]
    assert ingest_rates(2014, *first_batch, (None, "1"), (None, "2")) == row_multiset(
        [("undone", 5, 6)]
    )
    assert ingest_rates(
        2015, ("undone", "5"), ("once", "5"), ("late", None)
    ) == row_multiset([])
    assert ingest_rates(2013, ("late", "4")) == row_multiset([("late", 4, 5)])
    log_df = job.log.read().select("product_code", "entry_no")
    assert row_multiset(log_df) == row_multiset(
        [("undone", 0), ("undone", 1), ("late", 2)]
    )


def test_csv_files_are_ingested_exactly_once(spark, tmp_path, monkeypatch):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    job = loading.CsvIngestStream(
        Inputs(spark, tariff_files=input_dir), f"{tmp_path}/out"
    )
    (input_dir / "MFN_H4_USA_2012.CSV").write_text(
        "Year,SimpleAverage\n2012,5\n2012,5\n2001,9\n"
    )
    crash_after_first_write(job, monkeypatch)
    (input_dir / "MFN_H4_CHL_2012.CSV").write_text("SimpleAverage,Year\n6,2012\n")
    ingest_log = job.catch_up()
    assert row_multiset(ingest_log.drop("file_path")) == row_multiset(
        [("usa", 3, 2), ("chl", 1, 1)]
    )
    rows = job.rows.read().select("reporter_iso3", "simple_average")
    assert row_multiset(rows) == row_multiset([("usa", 5), ("usa", 5), ("chl", 6)])


def test_files_are_ingested_exactly_once_after_checkpoint_loss(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    job = loading.CsvIngestStream(
        Inputs(spark, tariff_files=input_dir), f"{tmp_path}/out"
    )
    (input_dir / "_ARG_2012.CSV").write_text("Year\n2012\n")
    job.catch_up()
    (tmp_path / "out/_checkpoint").rename(tmp_path / "lost")
    (input_dir / "MFN_H4_CHL_2012.CSV").write_text("Year\n2012\n")
    (input_dir / "MFN_H4_USA_2012.CSV").touch()
    ingest_log = job.catch_up(files_per_batch=1).drop("file_path")
    assert row_multiset(ingest_log) == row_multiset(
        [("arg", 1, 1), ("chl", 1, 1), ("usa", 0, 0)]
    )
    assert row_multiset(job.rows.read().select("reporter_iso3")) == row_multiset(
        [("arg",), ("chl",)]
    )


def test_running_job_ingests_new_files(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    job = loading.CsvIngestStream(
        Inputs(spark, tariff_files=input_dir), f"{tmp_path}/out"
    )
    query = job.start(interval="100 milliseconds")
    try:
        (input_dir / "upload").write_text("Year\n2012\n")
        (input_dir / "upload").rename(input_dir / "MFN_H4_USA_2012.CSV")
        # The current micro-batch may have listed the directory already, so wait for the next too.
        target_progress_count = len(query.recentProgress) + 2
        while len(query.recentProgress) < target_progress_count:
            assert not query.awaitTermination(0.1)
    finally:
        query.stop()
    assert row_multiset(job.result().drop("file_path")) == row_multiset([("usa", 1, 1)])
