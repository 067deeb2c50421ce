"""Test the reports on small synthetic inputs against hand-computed results."""

import math
from datetime import datetime

import pytest

from tests.support import (
    CONCORDANCE_SCHEMA,
    PAIR_SCHEMA,
    RATE_SCHEMA,
    row_multiset,
    table,
    tariff_lines,
)
from tradepanel.countries.reporters import find_code_mismatches
from tradepanel.tariffs import comparison, deliveries, duplicates, quality, summaries
from tradepanel.tariffs.cleaning import clean_tariffs
from tradepanel.tariffs.panel import harmonize_codes
from tradepanel.trade import deflection, flows, margins, policy
from tradepanel.treaties.memberships import build_membership_spells

TRADE_SCHEMA = (
    "aggregate_level int, trade_flow string, year int, reporter_iso string, partner_iso string, "
    "commodity_code string, trade_value_usd long"
)
FLOW_SCHEMA = "year int, importer string, exporter string"


def totals(spark, *reports):
    """Build bilateral totals from (flow, year, reporter, partner, value) tuples."""
    rows = [(0, *report[:4], "TOTAL", report[4]) for report in reports]
    return flows.build_bilateral_totals(table(spark, TRADE_SCHEMA, rows))


def test_product_imports_preserve_total_across_code_splits_and_merges(spark):
    code_mappings = [
        ("split", "x"),
        ("split", "y"),
        ("split", "y"),
        ("whole", "y"),
        ("gone", None),
    ]
    concordance_df = table(
        spark, CONCORDANCE_SCHEMA, [{"hs02": a, "hs12": b} for a, b in code_mappings]
    )
    included = [
        (2002, "split", 10),
        (2002, "split", 10),
        (2002, "whole", 1),
        (2002, "gone", 3),
    ]
    included += [(2002, None, 4), (2020, "whole", 0)]
    excluded = [
        (2001, "whole", 9),
        (2021, "whole", 9),
        (2002, "whole", -9),
        (2002, "whole", None),
    ]
    rows = [
        (6, "import", year, "a", "b", code, value)
        for year, code, value in included + excluded
    ]
    rows += [(6, "import", 2002, "a", partner, "whole", 9) for partner in ("a", None)]
    rows += [
        (4, "import", 2002, "a", "b", "whole", 9),
        (6, "export", 2002, "a", "b", "whole", 9),
    ]
    imports_df = flows.build_product_imports(
        table(spark, TRADE_SCHEMA, rows), concordance_df
    )
    expected = [(2002, "x", 5), (2002, "y", 6), (2002, None, 7), (2020, "y", 0)]
    assert row_multiset(imports_df) == row_multiset(
        (year, "a", "b", code, value) for year, code, value in expected
    )


def test_bilateral_panel_prefers_importer_value_even_if_zero(spark):
    totals_df = totals(
        spark,
        ("import", 2002, "a", "b", 0),
        ("export", 2002, "b", "a", 7),
        ("export", 2002, "a", "b", 5),
        ("import", 2002, "b", "a", None),
        ("import", 2020, "b", "a", 2),
        ("re-export", 2020, "a", "b", 9),
    )
    pairs_df = table(spark, PAIR_SCHEMA, [(2002, "a", "b", 1), (2019, "a", "b", 1)])
    assert row_multiset(
        policy.build_bilateral_panel(totals_df, pairs_df)
    ) == row_multiset(
        [
            (2002, "a", "b", 0, 7, 0, 1),
            (2002, "b", "a", None, 5, 5, 1),
            (2020, "b", "a", 2, None, 2, 0),
        ]
    )


def test_opposite_mirror_gaps_do_not_cancel_out(spark):
    mirror_values = [
        ("a", "b", 10, 20),
        ("a", "c", 20, 10),
        ("a", "d", 99, None),
        ("b", "a", 0, 0),
    ]
    reports = [
        ("import", 2002, importer, exporter, value)
        for importer, exporter, value, _ in mirror_values
    ]
    reports += [
        ("export", 2002, exporter, importer, value)
        for importer, exporter, _, value in mirror_values
    ]
    gaps_df = flows.compute_mirror_gaps(totals(spark, *reports))
    assert row_multiset(gaps_df) == row_multiset(
        [(2002, "a", 2, 30, 30, 1 / 3), (2002, "b", 1, 0, 0, None)]
    )


def test_weighted_tariffs_exclude_imports_with_null_rate(spark):
    rows = [
        ("a", 10, 1, 8),
        ("a", 30, 0, 4),
        ("a", 60, 1, None),
        ("b", 5, 0, None),
        ("c", 0, 1, 3),
    ]
    schema = "year int, importer string, import_value double, rta int, mfn_rate double"
    weighted_df = policy.compute_trade_weighted_tariffs(
        table(spark, schema, [(2002, *row) for row in rows])
    )
    assert row_multiset(weighted_df.drop("year")) == row_multiset(
        [
            ("a", 100, 40, 5, 3, 0.7),
            ("b", 5, 0, None, None, 0),
            ("c", 0, 0, None, None, None),
        ]
    )


def test_event_study_requires_observed_start_and_prior_year_trade(spark):
    rta_history = [
        (2009, "b", 0),
        (2010, "b", 1),
        (2012, "b", 0),
        (2013, "b", 1),
        (2010, "c", 1),
    ]
    pairs_df = table(
        spark,
        PAIR_SCHEMA,
        [(year, "a", partner, rta) for year, partner, rta in rta_history],
    )
    values_by_year = {2004: 1, 2005: 5, 2009: 10, 2010: 0, 2015: 40, 2016: 1}
    rows = [
        (year, "a", partner, value)
        for year, value in values_by_year.items()
        for partner in "bc"
    ]
    trade_df = table(
        spark, f"{FLOW_SCHEMA}, trade_value long", [*rows, (2015, "b", "a", 3)]
    )
    assert sorted(policy.run_event_study(trade_df, pairs_df).collect()) == [
        (-5, 1, pytest.approx(math.log(0.5))),
        (-1, 1, 0),
        (5, 1, pytest.approx(math.log(4))),
    ]


def test_diff_compares_latest_two_deliveries_and_breaks_ties_by_path(spark):
    def make_delivery(directory: str, year: int, rates: list[tuple]) -> list[dict]:
        metadata = {
            "file_path": f"{directory}/MFN_H4_ROM_2012.CSV",
            "received_at": datetime(year, 1, 1),
        }
        return [
            {**metadata, "product_code": code, "simple_average": rate}
            for code, rate in rates
        ]

    lines = [
        *make_delivery("z", 2013, [("oldest", "1")]),
        *make_delivery(
            "a", 2014, [("same", "5"), ("gone", "2"), ("blanked", "3"), ("twice", "4")]
        ),
        *make_delivery(
            "b", 2014, [("same", "5.0"), ("new", "NA"), ("blanked", ""), ("twice", "4")]
        ),
        *make_delivery("b", 2014, [("twice", "6")]),
        {},
    ]
    changes_df = deliveries.diff_latest_delivery(
        clean_tariffs(tariff_lines(spark, *lines))
    )
    expected = [
        ("gone", "removed", 2, None),
        ("new", "added", None, None),
        ("blanked", "changed", 3, None),
        ("twice", "changed", 4, 6),
    ]
    assert row_multiset(changes_df) == row_multiset(
        (2012, "rou", "H4", *change) for change in expected
    )


def test_rollup_averages_product_rates_not_group_averages(spark):
    rates = [("010110", 1), ("010120", 3), ("010210", 8), ("9", 0)]
    rollup_df = summaries.rollup_rates(
        table(spark, RATE_SCHEMA, [(2002, "a", *rate) for rate in rates])
    )
    assert row_multiset(rollup_df.drop("year", "reporter_iso")) == row_multiset(
        [
            ("heading", "0101", 2, 2, 1, 3),
            ("heading", "0102", 1, 8, 8, 8),
            ("heading", "9", 1, 0, 0, 0),
            ("chapter", "01", 3, 4, 1, 8),
            ("chapter", "9", 1, 0, 0, 0),
            ("total", "TOTAL", 4, 3, 0, 8),
        ]
    )


def test_coverage_gaps_report_nearest_schedules_even_outside_year_range(spark):
    reporter_years = [
        ("a", 2003),
        ("a", 2003),
        ("a", 2009),
        ("idle", 2002),
        (None, 2002),
    ]
    reporters_df = table(
        spark, "reporter_iso string", [("a",), ("a",), ("b",), (None,)]
    )
    panel_df = table(spark, "reporter_iso string, year int", reporter_years)
    assert row_multiset(
        quality.find_coverage_gaps(panel_df, reporters_df, (2002, 2004))
    ) == row_multiset(
        [("a", 2002, None, 2003), ("a", 2004, 2003, 2009)]
        + [("b", year, None, None) for year in (2002, 2003, 2004)]
    )


def test_flags_numeric_codes_that_do_not_match_file_name_reporter(spark):
    lookup_rows = [(642, "ROU"), (840, "USA"), (840, "PRI"), (1, None)]
    reported_codes = [
        ("a", "ROM", "642"),
        ("a", "USA", "840"),
        ("a", "USA", "NA"),
        ("a", "USA", "1"),
    ]
    reported_codes += [("a", "CHL", "840"), ("a", "CHL", "840.0"), ("b", "CHL", "840")]
    lines = [
        {"file_path": f"{d}/MFN_{iso}_2012.CSV", "reporter_iso_n": n}
        for d, iso, n in reported_codes
    ]
    lookup_df = table(spark, "country_code long, iso3_digit_alpha string", lookup_rows)
    mismatches_df = find_code_mismatches(
        clean_tariffs(tariff_lines(spark, *lines)), lookup_df
    )
    assert row_multiset(mismatches_df) == row_multiset(
        [("usa", 1, None, 1, 1), ("chl", 840, "pri", 3, 2)]
    )


def test_customs_union_requires_treaty_and_80_percent_matching_rates(spark):
    schedules = {"a": "11111", "b": "11112", "c": "11122", "d": "11333", "e": "11111"}
    rows = [
        (2002, iso, str(i), int(rate))
        for iso, rates in schedules.items()
        for i, rate in enumerate(rates)
    ]
    treaties = [
        ("a", "b", 1),
        ("b", "c", 1),
        ("c", "d", 1),
        ("a", "e", 0),
        ("a", "unrated", 1),
    ]
    pairs_df = table(
        spark, PAIR_SCHEMA, [(2002, *pair) for pair in treaties] + [(2003, "a", "e", 1)]
    )
    gaps_df = comparison.compute_partner_tariff_gaps(
        table(spark, RATE_SCHEMA, rows), pairs_df
    )
    customs_unions_df = comparison.detect_customs_unions(gaps_df)
    assert row_multiset(customs_unions_df) == row_multiset(
        (2002, member, "a", 3) for member in "abc"
    )


def test_membership_spells_are_classified_as_initial_accession_or_return(spark):
    records = [
        (2002, "a", "b", 1, " Pact ;;Pact"),
        (2003, "c", "a", 1, "Pact"),
        (2004, "a", "b", 1, "Pact"),
        (2004, "a", "c", 0, "Pact"),
        (2005, "b", "a", 1, "Pact"),
        (2005, "a", "b", 1, None),
    ]
    schema = "year int, country1 string, country2 string, rta int, treaty_titles string"
    panel_df = table(spark, schema, records)
    rta_history = [
        (2002, "b", 1),
        (2003, "c", 1),
        (2004, "b", 0),
        (2004, "c", 1),
        (2005, "b", 1),
    ]
    pairs_df = table(
        spark,
        PAIR_SCHEMA,
        [(year, "a", partner, rta) for year, partner, rta in rta_history],
    )
    assert row_multiset(build_membership_spells(panel_df, pairs_df)) == row_multiset(
        [
            ("Pact", "a", 2002, 2003, 2, "initial"),
            ("Pact", "b", 2002, 2002, 1, "initial"),
            ("Pact", "c", 2003, 2003, 1, "accession"),
            ("Pact", "a", 2005, 2005, 1, "return"),
            ("Pact", "b", 2005, 2005, 1, "return"),
        ]
    )


def test_duplicate_keys_are_classified_by_cause(spark):
    rate_overrides = {"simple_average": "NA", "min_rate": "5"}
    raw_df = tariff_lines(
        spark,
        *(
            {"product_code": code}
            for code in ("merged", "revised", "conflict", "same", "same")
        ),
        {"nomen_code": "H3", "product_code": "old", **rate_overrides},
        {
            "product_code": "revised",
            "file_path": "late/MFN_H4_USA_2012.CSV",
            **rate_overrides,
        },
        {"product_code": "conflict", **rate_overrides},
    )
    concordance_df = table(
        spark, CONCORDANCE_SCHEMA, [{"hs07": "old", "hs12": "merged"}]
    )
    harmonized_df = harmonize_codes(clean_tariffs(raw_df.union(raw_df)), concordance_df)
    causes_df = duplicates.explain(
        duplicates.materialize_duplicate_key_lines(harmonized_df)
    )
    assert row_multiset(causes_df.drop("year", "reporter_iso")) == row_multiset(
        [
            ("merged", 2, 2, 1, 2, True, False, False),
            ("revised", 2, 2, 2, 1, False, True, False),
            ("conflict", 2, 2, 1, 1, False, False, True),
        ]
    )
    filtered_df = duplicates.materialize_duplicate_key_lines(
        harmonized_df, "usa", revision="H3", source_code="old"
    )
    source_lines_df = duplicates.raw_lines(filtered_df, raw_df).select(
        "product_code", "raw.simple_average"
    )
    assert row_multiset(source_lines_df) == row_multiset(
        [("merged", "5"), ("old", "NA")]
    )


def test_growth_margins_require_consecutive_reported_years(spark):
    import_values = [
        (2002, "kept", 3),
        (2002, "lost", 2),
        (2003, "kept", 5),
        (2003, "new", 7),
    ]
    import_values += [(2003, "lost", 0), (2003, None, 9), (2005, "kept", 1)]
    rows = [(year, "b", "a", code, value) for year, code, value in import_values]
    imports_df = table(
        spark, f"{FLOW_SCHEMA}, commodity_code string, import_value double", rows
    )
    margins_df = margins.compute_growth_margins(
        imports_df, table(spark, PAIR_SCHEMA, [(2002, "a", "b", 1)])
    )
    assert row_multiset(margins_df) == row_multiset(
        [(2003, "b", "a", 0, 1, 1, 1, 1, 7, 2, 3, 5)]
    )


def test_deflection_routes_require_direct_partner_with_lower_tariff(spark):
    rates_by_country = {"a": 9, "b": 2 + 1e-10, "c": 2, "d": 5, "e": 9 - 1e-10, "f": 0}
    rates_df = table(
        spark,
        RATE_SCHEMA,
        [(2002, iso, "x", rate) for iso, rate in rates_by_country.items()],
    )
    pairs_df = table(
        spark, PAIR_SCHEMA, [(2002, "a", iso, int(iso != "f")) for iso in "bcdef"]
    )
    rows = [(2002, "a", iso, "x", 2**n) for n, iso in enumerate("cdef")]
    imports_df = table(
        spark, f"{FLOW_SCHEMA}, commodity_code string, import_value double", rows
    )
    routes_df = deflection.find_deflection_routes(rates_df, pairs_df, imports_df)
    assert row_multiset(routes_df) == row_multiset([(2002, "a", "x", 9, 3, 2, "b", 3)])
