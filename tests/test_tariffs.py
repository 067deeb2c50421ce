import pytest
from pyspark.sql import functions as F

from tests.plain_python import CSV_HEADER
from tests.support import (
    CONCORDANCE_SCHEMA,
    RATE_SCHEMA,
    row_multiset,
    table,
    tariff_lines,
)
from tradepanel.operators.columns import MissingColumnsError
from tradepanel.products.crosswalk import hs_crosswalk
from tradepanel.products.families import build_product_families
from tradepanel.schema import MEASURES, TARIFF_FIELDS
from tradepanel.tariffs import series
from tradepanel.tariffs.cleaning import clean_tariffs
from tradepanel.tariffs.panel import PANEL_KEY, tariff_panel, build_panel_with_lineage


@pytest.fixture(scope="module")
def concordance(spark):
    code_mappings = [
        ("010111", "010111", "010110", "010110", "010121", "010121"),
        ("010111", "010111", "010110", "010110", "010130", "010131"),
        ("280001", "280001", "280001", "285200", "285210", "285210"),
        ("280002", "280002", "280002", "285200", "285210", "285210"),
        (None, "900001", "900001", "900001", "900001", "900001"),
    ]
    return table(spark, CONCORDANCE_SCHEMA, code_mappings)


@pytest.mark.parametrize(
    ("delivered", "published"),
    [
        pytest.param(
            [("H0", "010111", "5")], [("010121", 5), ("010130", 5)], id="split"
        ),
        pytest.param(
            [("H1", "280001", "1"), ("H1", "280002", "2")],
            [("285210", 1), ("285210", 2)],
            id="merge keeps both rates",
        ),
        pytest.param(
            [("H2", "280001", "3"), ("H2", "280002", "3.0"), ("H4", "285210", "3e0")],
            [("285210", 3)],
            id="equal rows become one",
        ),
        pytest.param(
            [("H3", "777777", "4"), ("H3", "888888", "4")], [(None, 4)], id="unmatched"
        ),
        pytest.param(
            [("H4", "999999", "7")], [("999999", 7)], id="target passes unchecked"
        ),
        pytest.param(
            [("H5", "010131", "8")], [("010130", 8)], id="newer revision maps back"
        ),
        pytest.param(
            [(r, "010121", "9") for r in ("H6", "h4", None)], [], id="unknown revision"
        ),
        pytest.param([("H0", "NA", "1")], [("900001", 1)], id="null matches null"),
    ],
)
def test_product_codes_are_mapped_to_target_revision(
    spark, concordance, delivered, published
):
    fields = ("nomen_code", "product_code", "simple_average")
    lines = tariff_lines(
        spark, *(dict(zip(fields, line, strict=True)) for line in delivered)
    )
    panel = tariff_panel(clean_tariffs(lines), concordance)
    assert row_multiset(
        panel.select("commodity_code", "simple_average")
    ) == row_multiset(published)
    lineage_df = build_panel_with_lineage(clean_tariffs(lines), concordance)
    assert row_multiset(lineage_df.select(panel.columns).distinct()) == row_multiset(
        panel
    )


def test_target_revision_is_configurable(spark, concordance):
    cleaned_df = clean_tariffs(tariff_lines(spark, {"product_code": "285210"}))
    codes = tariff_panel(cleaned_df, concordance, target="H0").select("commodity_code")
    assert row_multiset(codes) == row_multiset([("280001",), ("280002",)])
    with pytest.raises(ValueError, match="H6"):
        hs_crosswalk(concordance, target="H6")


def test_csv_headers_are_accepted_and_extra_columns_pass_through(spark, concordance):
    lines = tariff_lines(spark, {"file_path": "in_1_x/MFN_H4_ROM_2012.CSV"})
    headers = dict(zip(TARIFF_FIELDS, CSV_HEADER.split(","), strict=True))
    raw_df = lines.withColumnsRenamed(headers).withColumns(
        {"UnitName": F.lit(" kg "), "N": F.lit(3)}
    )
    panel = tariff_panel(clean_tariffs(raw_df), concordance)
    assert panel.columns == [*PANEL_KEY, *MEASURES, "rate_note", "unit_name", "n"]
    assert row_multiset(panel.select("reporter_iso", "unit_name", "n")) == row_multiset(
        [("rou", "kg", 3)]
    )


def test_missing_column_raises_error(spark):
    with pytest.raises(MissingColumnsError, match="min_rate"):
        clean_tariffs(tariff_lines(spark).drop("min_rate"))


def test_first_year_is_inclusive_and_configurable(spark):
    lines = tariff_lines(
        spark, *({"year": year} for year in ("2001", " 2002.9", "x", None))
    )
    assert row_multiset(clean_tariffs(lines).select("year")) == row_multiset([(2002,)])
    assert row_multiset(
        clean_tariffs(lines, first_year=2001).select("year")
    ) == row_multiset([(2001,), (2002,)])


def test_long_chain_of_splits_and_merges_forms_one_family(spark):
    chain = [
        (f"{n // 2:03}", f"{(n + 1) // 2:03}", None, None, None, None)
        for n in range(400)
    ]
    isolated = [(None, None, "000", None, None, None), (None,) * 6]
    families = build_product_families(
        table(spark, CONCORDANCE_SCHEMA, chain + isolated)
    )
    sizes = families.groupBy("family_id", "family_size").count()
    assert row_multiset(sizes) == row_multiset([("H0:000", 401, 401), ("H2:000", 1, 1)])


def test_outlier_requires_five_years_and_deviation_above_threshold(spark):
    histories = {
        "typo": [5, 5, 500, 5, 6, 6],
        "edge": [5, 5, 15, 5, 5],
        "short": [5, 5, 500, 5],
    }
    rows = [
        (year, "usa", product, float(rate))
        for product, rates in histories.items()
        for year, rate in enumerate(rates, 2002)
    ]
    outliers = series.find_rate_outliers(table(spark, RATE_SCHEMA, rows))
    assert row_multiset(outliers) == row_multiset(
        [(2004, "usa", "typo", 500, 5.5, 494.5)]
    )
