import pytest

from tests.support import row_multiset, list_file_mtimes, physical_plan, table
from tradepanel.storage.stored_table import StoredTable

SCHEMA = "year int, k string, version int"
KEY = ["year", "k"]
INITIAL_ROWS = [(2002, "a", 1), (2002, None, 1), (2003, "a", 1)]


@pytest.fixture(params=[1000, 0], ids=["small batches", "large batches"])
def stored(spark, tmp_path, monkeypatch, request):
    monkeypatch.setattr(
        "tradepanel.storage.stored_table.MAX_BROADCAST_KEYS", request.param
    )
    stored_table = StoredTable(spark, tmp_path, ["year"])
    stored_table.append(table(spark, SCHEMA, INITIAL_ROWS))
    return stored_table


def test_insert_missing_adds_only_new_keys(spark, stored):
    for scope_cols in (KEY, [], KEY):
        stored.insert_missing(
            table(spark, SCHEMA, [(2002, None, 2), (2004, "a", 2)]), KEY, scope_cols
        )
        assert row_multiset(stored.read()) == row_multiset(
            [*INITIAL_ROWS, (2004, "a", 2)]
        )


def test_missing_with_narrow_key_avoids_shuffle_when_all_keys_are_new(spark, tmp_path):
    def make_batch(*keys):
        return table(spark, SCHEMA, [(2002, key, 1) for key in keys])

    stored_table = StoredTable(spark, tmp_path)
    stored_table.append(make_batch("a", "a", None))
    assert row_multiset(
        stored_table.missing(make_batch("a", "a", None, "", "b", "b"), ["k"])
    ) == row_multiset(make_batch("", "b", "b"))
    assert stored_table.missing(make_batch(), ["k"]).isEmpty()
    all_new_df = stored_table.missing(make_batch("b", "b"), ["k"])
    assert row_multiset(all_new_df) == row_multiset(
        make_batch("b", "b")
    ) and "Exchange" not in physical_plan(all_new_df)


def test_upsert_writes_only_changed_partitions_without_modifying_existing_files(
    spark, stored, tmp_path
):
    mtimes_before = list_file_mtimes(tmp_path)
    stored.upsert(table(spark, SCHEMA, [(2002, "a", 2), (2002, "a", 3)]), KEY)
    assert row_multiset(stored.read()) == row_multiset(
        [(2002, "a", 2), (2002, "a", 3), *INITIAL_ROWS[1:]]
    )
    assert mtimes_before.items() <= list_file_mtimes(tmp_path).items()
    assert stored.superseded_folders() == ["load=000001-append/year=2002"]


def test_read_prunes_partitions_not_in_batch(spark, tmp_path):
    rows = [(2002, key, 1) for key in ("a", None, "007", "a b/c=%41", "{*[?]}\\")]
    stored_table = StoredTable(spark, tmp_path, KEY)
    stored_table.append(table(spark, SCHEMA, rows))
    assert row_multiset(stored_table.read()) == row_multiset(rows)
    batch_df = table(spark, SCHEMA, [*rows[1:], (2003, "a", 1)])
    assert row_multiset(stored_table.read(near=batch_df)) == row_multiset(rows[1:])


def test_newer_versions_returns_only_latest_rows_newer_than_stored(spark, stored):
    incoming_rows = [
        (2002, "a", 1),
        (2003, "a", 0),
        (2003, "a", 5),
        (2003, "a", 4),
        (2009, "b", 0),
    ]
    newer_df = stored.newer_versions(
        table(spark, SCHEMA, incoming_rows), KEY, ["version"]
    )
    assert row_multiset(newer_df) == row_multiset([(2003, "a", 5), (2009, "b", 0)])


def test_uncommitted_load_is_ignored(spark, stored, tmp_path):
    uncommitted_df = table(spark, "k string, version int", [("z", 9)])
    uncommitted_df.write.parquet(f"{tmp_path}/load=000002-replace/year=2002")
    assert row_multiset(stored.read()) == row_multiset(INITIAL_ROWS)
    stored.append(table(spark, SCHEMA, [(2002, "b", 1)]))
    assert row_multiset(stored.read()) == row_multiset([*INITIAL_ROWS, (2002, "b", 1)])


def test_compaction_preserves_tags_and_append_count(spark, tmp_path):
    stored_table = StoredTable(spark, tmp_path)
    for version, tag in enumerate((1, 11, 1)):
        stored_table.append(table(spark, SCHEMA, [(2002, "a", version)]), tag=tag)
        stored_table.compact()
    assert row_multiset(stored_table.read()) == row_multiset(
        (2002, "a", version) for version in range(3)
    )
    assert row_multiset(stored_table.read_tagged(1)) == row_multiset(
        [(2002, "a", 0), (2002, "a", 2)]
    )
    assert stored_table.read_tagged(2) is None
    assert (len(stored_table.current_folders()), stored_table.append_count()) == (1, 3)


def test_read_prunes_buckets_not_in_batch(spark, tmp_path):
    rows = [
        (year, key, 1) for year in (2002, 2003) for key in [None, *map(str, range(40))]
    ]
    stored_table = StoredTable(spark, tmp_path, ["year"], "k", buckets=8)
    stored_table.append(table(spark, SCHEMA, rows))
    pruned_df = stored_table.read(near=table(spark, SCHEMA, rows[:1]))
    assert (
        len(pruned_df.inputFiles()) == 1
        and rows[0] in row_multiset(pruned_df)
        and pruned_df.count() < 12
    )
    assert row_multiset(stored_table.read()) == row_multiset(rows)
    with pytest.raises(ValueError, match="not divided"):
        StoredTable(spark, tmp_path, ["year"], "k", buckets=4).read()


def test_first_load_defines_schema_even_if_empty(spark, tmp_path):
    stored_table = StoredTable(spark, tmp_path, ["year"])
    with pytest.raises(FileNotFoundError):
        stored_table.read()
    stored_table.append(table(spark, SCHEMA, []))
    assert stored_table.read().columns == ["year", "k", "version"]
    with pytest.raises(ValueError, match="version:int"):
        stored_table.append(table(spark, "year int, k string, version string", []))
