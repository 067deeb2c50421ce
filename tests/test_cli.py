import pyarrow as pa
import pyarrow.dataset as ds
import pytest

from tests.plain_python import make_zip
from tests.support import row_multiset
from tradepanel.cli import STORED_TABLES, main
from tradepanel.storage.datasets import read_dataset
from tradepanel.storage.stored_table import StoredTable


def run(*args) -> int:
    return main(list(map(str, args)))


def test_builds_panel_with_extra_columns_from_single_archive(spark, tmp_path, capsys):
    csv = "NomenCode,Year,ProductCode,SimpleAverage,Unit\nH0,2001,010111,5,kg\nH0,1999,010111,5,\n"
    archive = tmp_path / "rates.ZIP"
    concordance = tmp_path / "concordance.csv"
    archive.write_bytes(make_zip({"MFN/a.zip": make_zip({"MFN_H0_ZAR_2001.CSV": csv})}))
    concordance.write_text("hs92,hs96,hs02,hs07,hs12,hs17\n010111,,,010110,010121,\n")
    inputs = [
        f"--table=tariff_archives={archive}",
        f"--table=hs_concordance={concordance}",
    ]
    options = ["--source=archives", "--first-year=2000", "--target=H3"]
    assert (
        run("tariffs", *inputs, *options, "--no-audit", "--output", tmp_path / "out")
        == 0
    )
    assert "tariffs: built" in capsys.readouterr().out
    panel = read_dataset(spark, tmp_path / "out/tariffs")
    actual = panel.select(
        "year", "reporter_iso", "commodity_code", "simple_average", "unit"
    )
    assert row_multiset(actual) == row_multiset([(2001, "cod", "010110", 5, "kg")])


@pytest.mark.parametrize(
    "command",
    [
        ["treaties"],
        ["audit", "--source=files"],
        ["validate"],
        ["all", "--source=files"],
        ["stream", "delivery-monitor"],
        ["query", "hs_crosswalk"],
        *(["load", name] for name in STORED_TABLES),
    ],
    ids=" ".join,
)
def test_command_writes_output(spark, odd_dir, tmp_path, command):
    assert run(*command, "--input", odd_dir, "--output", tmp_path) == 0
    assert any(tmp_path.rglob("*.parquet"))


def test_converts_panel_written_by_another_tool(spark, tmp_path):
    panel = pa.table(
        {"year": [2002, 2021], "reporter_iso": ["007", "usa"], "rate": [1.5, 2.5]}
    )
    ds.write_dataset(
        panel, tmp_path / "in", format="parquet", partitioning=["year", "reporter_iso"]
    )
    assert run("convert", tmp_path / "in", "--output", tmp_path / "out") == 0
    assert (tmp_path / "out/year=2002/reporter_iso=007").is_dir()
    assert row_multiset(read_dataset(spark, tmp_path / "out")) == row_multiset(
        [(2002, "007", 1.5)]
    )


@pytest.mark.parametrize(
    "command",
    [
        ["tariffs", "--source=files"],
        ["all", "--source=files"],
        ["stream", "csv-ingest", "--extra-columns=unit"],
    ],
    ids=" ".join,
)
def test_lines_differing_only_in_extra_column_are_not_deduplicated(
    spark, odd_dir, tmp_path, command
):
    lines = ["kg,7", "kg,7.0", "t,7", "NA,seven"]
    csv = "NomenCode,Year,ProductCode,Unit,Quota\n" + "".join(
        f"H4,2012,01,{x}\n" for x in lines
    )
    (tmp_path / "MFN_H4_USA_2012.CSV").write_text(csv)
    options = [f"--table=tariff_files={tmp_path}", "--type=quota=int"]
    assert (
        run(*command, *options, "--input", odd_dir, "--output", tmp_path / "out") == 0
    )
    if command[0] == "stream":
        stored = StoredTable(spark, tmp_path / "out/rows").read().distinct()
    else:
        stored = read_dataset(spark, tmp_path / "out/tariffs")
    assert row_multiset(stored.select("unit", "quota")) == row_multiset(
        [("kg", 7), ("t", 7), (None, None)]
    )


def test_inspection_queries_accept_parameters(spark, tiny_dir, tmp_path, capsys):
    def run_query(name: str, **parameters: str):
        options = [f"--set={key}={value}" for key, value in parameters.items()]
        assert (
            run(
                "query",
                name,
                *options,
                "--input",
                tiny_dir,
                "--output",
                tmp_path / name,
            )
            == 0
        )
        return read_dataset(spark, tmp_path / name)

    key = ["reporter_iso_n", "product_code"]
    lines = spark.read.parquet(f"{tiny_dir}/tariff_lines.parquet").select(key)
    reporter, product = lines.where(
        "reporter_iso_n > '784' AND product_code > '02'"
    ).first()
    result = run_query("tariff_point_lookup", reporter=reporter, product=product)
    assert set(row_multiset(result.select(key))) == {(reporter, product)}

    mapping = spark.read.parquet(f"{tiny_dir}/hs_concordance.parquet").dropna().first()
    (row,) = run_query(
        "crosswalk_sources", revision="H3", target_code=mapping.hs12
    ).collect()
    assert row[:2] == ("H3", mapping.hs12) and mapping.hs07 in row.source_codes.split(
        ","
    )
    assert run("query", "hs_crosswalk", "--set=a=b", "--input", tiny_dir) == 1
    assert "no parameters" in capsys.readouterr().err


def test_missing_input_reports_error_and_writes_no_output(spark, tmp_path, capsys):
    assert run("treaties", "--input", tmp_path, "--output", tmp_path / "out") == 1
    assert "treaty_dyads" in capsys.readouterr().err
    assert not (tmp_path / "out").exists()


def test_lists_queries_with_descriptions(capsys):
    assert run("queries") == 0
    assert "One rate per year, reporter and HS 2012 product." in capsys.readouterr().out
