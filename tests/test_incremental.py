"""Check that incremental loads give the same tables regardless of batch order, replays and failures."""

from datetime import datetime, timedelta

import pytest

from tests.support import (
    DYAD_SCHEMA,
    REGISTER_SCHEMA,
    assert_same_table,
    row_multiset,
    list_file_mtimes,
    run_sql,
    table,
    tariff_lines,
)
from tradepanel.countries.names import CountryLookup
from tradepanel.definitions import build_definition_sql
from tradepanel.incremental.queries import split_into_batches
from tradepanel.incremental.repair import RepairableTreatyPanel
from tradepanel.incremental.tariffs import CumulativePanel, CurrentPanel, RateHistory
from tradepanel.incremental.treaties import CurrentTreatyPanel
from tradepanel.storage.stored_table import StoredTable
from tradepanel.tables import Tables
from tradepanel.tariffs.cleaning import clean_tariffs


@pytest.fixture(scope="module")
def tables(spark, odd_dir):
    return Tables(spark, odd_dir)


def load_out_of_order_with_retries(
    load_batch, df, timestamp_col: str, monkeypatch
) -> None:
    """Load three batches out of order, with one failure before an upsert and one replayed batch."""

    def failing_upsert(*_):
        raise OSError("stopped")

    early, middle, late = split_into_batches(
        df, timestamp_col, ["2003-01-01 05:00:00", "2020-01-01"]
    )
    load_batch(middle)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(StoredTable, "upsert", failing_upsert)
        load_batch(late)
    for batch in (late, early, middle):
        load_batch(batch)


def test_current_tariff_panel(spark, tables, odd_dir, tmp_path, monkeypatch):
    panel = CurrentPanel(spark, tmp_path, tables.concordance)
    load_out_of_order_with_retries(
        panel.load, tables.cleaned, "received_at", monkeypatch
    )
    expected = run_sql(build_definition_sql("tariff_panel_upsert"), odd_dir)
    assert_same_table(panel.read().drop("received_at"), expected)
    null_reporter_df = tables.cleaned.where("reporter_iso3 IS NULL").distinct()
    assert row_multiset(panel.unattributed.read()) == row_multiset(null_reporter_df)


def test_upsert_writes_only_schedules_with_newer_delivery(spark, tables, tmp_path):
    def make_line(reporter: str, year: int, product: str) -> dict:
        path = f"{year}/MFN_H4_{reporter}_2012.CSV"
        return {
            "file_path": path,
            "received_at": datetime(year, 1, 1),
            "product_code": product,
        }

    panel = CurrentPanel(spark, tmp_path, tables.concordance)
    first_batch = [
        make_line("USA", 2014, "01"),
        make_line("USA", 2014, "02"),
        make_line("CHL", 2014, "01"),
    ]
    second_batch = [make_line("USA", 2015, "03"), make_line("CHL", 2013, "04")]
    for batch in (first_batch, second_batch):
        panel.load(clean_tariffs(tariff_lines(spark, *batch)))
    products_df = panel.read().select("reporter_iso", "commodity_code")
    assert row_multiset(products_df) == row_multiset([("usa", "03"), ("chl", "01")])
    second_version_df = panel.table.rows.read().where("edition = 1")
    assert row_multiset(second_version_df.select(products_df.columns)) == row_multiset(
        [("usa", "03")]
    )
    panel.table.compact()
    assert row_multiset(panel.table.rows.read().drop("edition")) == row_multiset(
        panel.read()
    )
    assert row_multiset(panel.read().select(products_df.columns)) == row_multiset(
        products_df
    )


def test_current_treaty_panel(spark, tables, odd_dir, tmp_path, monkeypatch):
    panel = CurrentTreatyPanel(spark, tmp_path, tables.lookup)
    load_out_of_order_with_retries(panel.load, tables.dyads, "recorded_at", monkeypatch)
    assert_same_table(
        panel.read(), run_sql(build_definition_sql("treaty_panel_upsert"), odd_dir)
    )
    mtimes_before = list_file_mtimes(tmp_path)
    panel.load(tables.dyads)
    assert list_file_mtimes(tmp_path) == mtimes_before


def test_rate_history(spark, tables, odd_dir, tmp_path, monkeypatch):
    history = RateHistory(spark, tmp_path)
    load_out_of_order_with_retries(
        history.load, tables.cleaned, "received_at", monkeypatch
    )
    assert_same_table(
        history.read(), run_sql(build_definition_sql("tariff_rate_history"), odd_dir)
    )
    mtimes_before = list_file_mtimes(tmp_path)
    history.load(split_into_batches(tables.cleaned, "received_at")[-1])
    assert list_file_mtimes(tmp_path) == mtimes_before


def test_late_arriving_delivery_splits_version_for_as_of_queries(spark, tmp_path):
    def make_delivery(year: int, rate: str) -> dict:
        path = f"{year}/MFN_H4_USA_2012.CSV"
        return {
            "file_path": path,
            "received_at": datetime(year, 1, 1),
            "simple_average": rate,
        }

    history = RateHistory(spark, tmp_path)
    history.load(
        clean_tariffs(
            tariff_lines(spark, make_delivery(2013, "5"), make_delivery(2017, "5"))
        )
    )
    assert history.read().count() == 1
    history.load(clean_tariffs(tariff_lines(spark, make_delivery(2015, "7"))))
    for as_of_date, expected_rates in {
        "2012-06-01": [],
        "2015-01-01": [7],
        "2017-01-01": [5],
    }.items():
        assert [
            row.simple_average for row in history.as_of(as_of_date).collect()
        ] == expected_rates


@pytest.mark.parametrize("n_versions", [2, 100], ids=["usual", "hot"])
def test_rate_history_handles_duplicates_ties_and_nulls_under_skew(
    spark, tmp_path, n_versions
):
    timestamps = [
        datetime(2013, 1, 1) + timedelta(hours=7 * n) for n in range(3 * n_versions)
    ]
    raw_df = tariff_lines(
        spark,
        *({"product_code": str(code)} for code in range(2000)),
        *[{"simple_average": "-1"}] * len(timestamps),
        *(
            {"received_at": ts, "simple_average": str(n // 3)}
            for n, ts in enumerate(timestamps)
        ),
        *(
            {name: None}
            for name in ("nomen_code", "year", "product_code", "simple_average")
        ),
    )
    history = RateHistory(spark, tmp_path)
    for batch in (raw_df.limit(0), raw_df.union(raw_df)):
        history.load(clean_tariffs(batch))
    start_times = timestamps[::3]
    expected = zip(
        start_times, [*start_times[1:], None], range(n_versions), strict=True
    )
    versions_df = history.read().where("product_code = '010121'")
    assert row_multiset(
        versions_df.select("valid_from", "valid_to", "simple_average")
    ) == row_multiset(expected)
    assert history.read().count() == 2000 + n_versions


def test_append_deduplicates_rows_and_leaves_other_partitions_unchanged(
    spark, tables, tmp_path
):
    panel = CumulativePanel(spark, tmp_path, tables.concordance)
    panel.load(clean_tariffs(tariff_lines(spark, {}, {"year": "2013"})), batch=1)
    mtimes_before = list_file_mtimes(tmp_path)
    second_batch_df = clean_tariffs(
        tariff_lines(spark, {"simple_average": "5.0"}, {"simple_average": "NA"})
    )
    for batch_id in (2, 3):
        panel.load(second_batch_df, batch=batch_id)
    actual_df = panel.read().select("year", "simple_average", "first_batch")
    assert row_multiset(actual_df) == row_multiset(
        [(2012, 5, 1), (2013, 5, 1), (2012, None, 2)]
    )
    assert mtimes_before.items() <= list_file_mtimes(tmp_path).items()
    assert len(list(tmp_path.glob("*/year=2013"))) == 1


def test_repair_with_custom_alias_recovers_and_recodes_rows_idempotently(
    spark, tmp_path
):
    register_df = table(
        spark, REGISTER_SCHEMA, [("old", "Avalon"), ("bre", "Bree"), (None, "Bree")]
    )
    records = [
        (2002, "Avalon", "Bree"),
        (2002, "AVALON", "Bree"),
        (2003, "Bree", "Nowhere"),
    ]
    panel = RepairableTreatyPanel(spark, tmp_path, CountryLookup(register_df))
    panel.build(table(spark, DYAD_SCHEMA, [(*record, 1) for record in records]))
    assert row_multiset(panel.read()) == row_multiset([(2002, "old", "bre", 1, False)])
    aliases_df = table(
        spark, "country_name string, country_iso string", [("ÁVALON", "new")]
    )
    for _ in range(2):
        panel.repair(aliases_df)
        assert row_multiset(panel.read()) == row_multiset(
            (2002, "new", "bre", 1, recovered) for recovered in (False, True)
        )
    assert panel.rows.superseded_folders() == ["load=000001-whole/year=2002"]
    assert row_multiset(panel.aliases.read()) == row_multiset([("avalon", "new")])
    assert {row.name2 for row in panel.unresolved().collect()} == {"Nowhere"}
