from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import plain_python
from tests.support import row_multiset, overridden, table
from tradepanel.schema import TARIFF_FIELDS
from tradepanel.sources import csv_files
from tradepanel.sources.inputs import Inputs

FILE_SCHEMA = "file_path string, content string"
BOM = "\N{BYTE ORDER MARK}"

# Synthetic file contents, some deliberately malformed, mapped to their expected (a, b) records.
CASES = {
    "A,B\n01,2\n": [("01", "2")],
    "B,C,A\r\n1,2,3\r\n": [("3", "1")],
    f'{BOM}\n"A","B"\n\n \t\r\n1,2': [("1", "2")],
    'A,B\n"x,""y""\r\n\nz",""\n': [('x,"y"\r\n\nz', None)],
    'A,B\n5" pipe,x\n"NA", NA\xa0\n': [('5" pipe', "x"), (None, None)],
    "A,B\n1\n1,2,3\n,\n1\n": [("1", None), ("1", "2"), (None, None), ("1", None)],
    'A,B\n1,"never closed\n2,3': [("1", "never closed\n2,3")],
    "A,B\nc:\\,$1\n": [("c:\\", "$1")],
    "A,A\n1,2": [("1", None)],
    "A,B": [],
    "\n\r\n": [],
    BOM: [],
    "": [],
    None: [],
}


def files(spark, contents):
    return table(
        spark, FILE_SCHEMA, [(f"{n}.CSV", text) for n, text in enumerate(contents)]
    )


@pytest.mark.parametrize("block_records", [1, 2, 5000])
def test_aligns_records_by_header_for_any_block_size(spark, block_records):
    parsed = csv_files.parse_csv(files(spark, CASES), ["a", "b"], block_records)
    expected = [
        (f"{n}.CSV", *row) for n, rows in enumerate(CASES.values()) for row in rows
    ]
    assert row_multiset(parsed) == row_multiset(expected)


def test_count_records_matches_parsed_row_count(spark):
    counts = files(spark, CASES).select(
        "content", csv_files.count_records(F.col("content"))
    )
    assert dict(counts.collect()) == {
        content: len(rows) for content, rows in CASES.items()
    }


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(
    bodies=st.lists(
        st.lists(
            st.sampled_from(['"', '"', ",", "\n", "\r\n", "x", "é y", "NA"]),
            max_size=14,
        ),
        min_size=80,
        max_size=100,
    )
)
def test_parser_matches_stdlib_csv_on_random_input(spark, bodies):
    contents = ["A,B,C\n" + "".join(body) for body in bodies]
    expected = [
        (f"{n}.CSV", *record)
        for n, content in enumerate(contents)
        for record in plain_python.parse_csv_records(content, "abc")
    ]
    assert row_multiset(
        csv_files.parse_csv(files(spark, contents), "abc", 2)
    ) == row_multiset(expected)


def test_long_quoted_field_is_not_truncated(spark):
    note = 'a "b",\n' * 200_000 + "end"
    content = 'A,B\n"' + note.replace('"', '""') + '",1\n'
    assert row_multiset(
        csv_files.parse_csv(files(spark, [content]), "ab")
    ) == row_multiset([("0.CSV", note, "1")])


def test_large_file_is_split_across_partitions(spark):
    content = "A\n" + "\n".join(map(str, range(100_000)))
    with overridden(spark, no_coalescing=True):
        parsed = csv_files.parse_csv(files(spark, [content]), "a")
        partition_sizes = [
            size for _, size in parsed.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 100_000 and max(partition_sizes) < 50_000


def test_reads_directory_as_file_table(spark, tmp_path):
    (tmp_path / "late drop").mkdir()
    (tmp_path / "a.CSV").write_text("Year,ProductCode\n2002,010310\n")
    (tmp_path / "late drop/b.CSV").write_bytes(
        b"ProductCode,Year,Unit\n\xff1,2003,kg\n"
    )
    (tmp_path / "ignored.csv").write_text("Year\n2004\n")
    files_df = Inputs(spark, tariff_files=tmp_path).table("tariff_files")
    assert csv_files.discover_fields(files_df) == [*TARIFF_FIELDS, "unit"]
    assert row_multiset(
        csv_files.scan_csv_files(files_df, ["year", "product_code", "unit"])
    ) == row_multiset(
        [
            (f"file:{tmp_path}/a.CSV", "2002", "010310", None),
            (
                f"file:{tmp_path}/late drop/b.CSV",
                "2003",
                "\N{REPLACEMENT CHARACTER}1",
                "kg",
            ),
        ]
    )


def test_header_layouts_list_missing_and_extra_columns(spark):
    drifted_header = plain_python.CSV_HEADER.replace("Year", '"Unit Name"').replace(
        "Min_Rate", "UnitName"
    )
    layouts = csv_files.summarize_header_layouts(
        files(spark, [drifted_header, f"{BOM}{drifted_header}\r\n1", "", None])
    )
    assert row_multiset(layouts.drop("layout")) == row_multiset(
        [(2, "min_rate,year", "rate_note,unit_name")]
    )


def test_lists_all_matching_files_recursively(spark, tmp_path):
    names = [
        "_ARG_2012.CSV",
        ".a.CSV",
        "_drop/b.CSV",
        "a/b/c/d e/%41?#.CSV",
        "x.CSV/inner.CSV",
    ]
    contents = {**dict.fromkeys(names, "Year\n2012\n"), "empty.CSV": ""}
    for name, content in contents.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(content)
    files_df = Inputs(spark, tariff_files=tmp_path).table("tariff_files")
    assert row_multiset(files_df) == row_multiset(
        (f"file:{tmp_path}/{name}", text) for name, text in contents.items()
    )


def test_rejects_extra_column_that_collides_with_derived_column(spark):
    with pytest.raises(ValueError, match="commodity_code"):
        csv_files.discover_fields(files(spark, ["Year,CommodityCode\n"]))


def test_per_field_unquoting_applies_only_to_records_with_embedded_commas_or_quotes(
    spark, monkeypatch
):
    monkeypatch.setattr(csv_files, "_unquote", lambda field: F.lit("by field"))
    content = 'A,B\n"1",""\r\n"x\ny",2\n"3,4",5\n"6""",7\n'
    parsed = csv_files.parse_csv(files(spark, [content]), "ab").drop("file_path")
    assert row_multiset(parsed) == row_multiset(
        [("1", None), ("x\ny", "2"), *[("by field", "by field")] * 2]
    )


def test_parser_matches_stdlib_csv_on_all_short_inputs(spark):
    # Generate every six-character combination of the special characters, including malformed CSV.
    contents = ["A,B,C\n" + "".join(body) for body in product('",\nx', repeat=6)]
    expected = [
        (f"{n}.CSV", *record)
        for n, content in enumerate(contents)
        for record in plain_python.parse_csv_records(content, "abc")
    ]
    assert row_multiset(
        csv_files.parse_csv(files(spark, contents), "abc", 2)
    ) == row_multiset(expected)
