import pytest

from tests.support import row_multiset, table
from tradepanel.countries.reporters import reporter_universe
from tradepanel.operators.columns import MissingColumnsError
from tradepanel.sources.inputs import Inputs

TRADE_SCHEMA = "aggregate_level int, trade_flow string, year int, reporter_iso string, reporter_code long"
TRADE_PARTITION_COLUMNS = ["aggregate_level", "trade_flow", "year", "reporter_iso"]


def test_csv_input_is_cast_to_schema_and_keeps_extra_columns(spark, tmp_path):
    csv_text = 'Country Code,iso3_digit_alpha,Note\n4,007,"a, ""b""\nc"\nNA,,\n'
    (tmp_path / "country_codes.csv").write_text(csv_text)
    codes_df = Inputs(spark, tmp_path).table("country_codes")
    assert codes_df.columns == ["country_code", "iso3_digit_alpha", "note"]
    assert row_multiset(codes_df) == row_multiset(
        [(4, "007", 'a, "b"\nc'), (None, None, None)]
    )


def test_invalid_inputs_fail_fast(spark, tmp_path):
    (tmp_path / "country_names.csv").write_text("country_iso\nabc\n")
    inputs = Inputs(spark, tmp_path)
    with pytest.raises(MissingColumnsError, match="country_name_english"):
        inputs.table("country_names")
    with pytest.raises(FileNotFoundError, match="treaty_dyads"):
        inputs.table("treaty_dyads")
    with pytest.raises(ValueError, match="dyads"):
        Inputs(spark, dyads="somewhere")


def test_reporter_universe_prunes_trade_partitions(spark, tmp_path):
    matching_rows = [(0, "export", 2002, "007", 1), (0, "export", 2020, None, 2)]
    pruned_rows = [
        (2, "export", 2002, "1", 3),
        (0, "import", 2002, "1", 4),
        (0, "export", 2021, "1", 5),
    ]
    trade_dir = tmp_path / "trade_flows"
    trade_df = table(spark, TRADE_SCHEMA, matching_rows + pruned_rows)
    trade_df.write.parquet(str(trade_dir), partitionBy=TRADE_PARTITION_COLUMNS)
    # Corrupt the partitions that should be pruned so that reading any of them fails.
    for pattern in ("aggregate_level=2/*/*", "*/trade_flow=import/*", "*/*/year=2021"):
        for file in trade_dir.glob(f"{pattern}/*/*.parquet"):
            file.write_text("not parquet")
    reporters_df = reporter_universe(Inputs(spark, tmp_path))
    assert row_multiset(reporters_df) == row_multiset([(1, "007"), (2, None)])
    assert all(
        "aggregate_level=0/trade_flow=export" in file
        for file in reporters_df.inputFiles()
    )
