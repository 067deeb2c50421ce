from datetime import datetime

import pytest

from tests.support import DYAD_SCHEMA, PAIR_SCHEMA, REGISTER_SCHEMA, row_multiset, table
from tradepanel.countries.aliases import DEFAULT_ALIASES
from tradepanel.countries.names import CountryLookup
from tradepanel.countries.upkeep import validate_lookup, suggest_aliases
from tradepanel.treaties import pairs, panel

ALIAS_SCHEMA = "folded_name string, country_iso string"

# Synthetic treaty records, each with the country code pairs expected in the panel.
RECORDS = [
    ((2002, "Chile", "Peru", 1), [("chl", "per")]),
    ((2002, "Chile", "Peru", 1), [("chl", "per")]),
    ((2001, "Chile", "Peru", 1), []),
    ((2003, "Belgium", "Chile", 0), [("bel", "chl")]),
    ((2004, "Côte d’Ivoire", "São Tomé & Príncipe", 1), [("civ", "stp")]),
    ((2005, "North Korea", "UNITED STATES", 0), [("pkr", "usa")]),
    ((2005, "CHILE", "Peru", 1), []),
    ((2005, "Russia ", "Peru", 1), []),
    ((2005, "Chile", "Peru", None), []),
    ((2006, "Sudan", "Peru", 1), [("sdn", "per"), ("xsd", "per")]),
    ((2030, "Peru", "Peru", 1), [("per", "per")]),
    ((None, "Peru", "Chile", 1), []),
]


@pytest.fixture(scope="module")
def register(spark):
    names = {
        "chl": "Chile",
        "per": "Peru",
        "blx": "Belgium",
        "sdn": "Sudan",
        "xsd": "Sudan",
    }
    return table(spark, REGISTER_SCHEMA, names.items())


@pytest.fixture(scope="module")
def dyads(spark):
    return table(spark, DYAD_SCHEMA, [record for record, _ in RECORDS])


def test_treaty_panel(dyads, register):
    expected = [
        (record[0], *codes, record[3])
        for record, code_pairs in RECORDS
        for codes in code_pairs
    ]
    panel_df = panel.treaty_panel(dyads, CountryLookup(register))
    assert panel_df.columns == ["year", "country1", "country2", "rta"]
    assert row_multiset(panel_df) == row_multiset(expected)


def test_row_counts_reconcile_with_input_and_panel(dyads, register):
    by_outcome = panel.reconcile_row_counts(dyads, CountryLookup(register)).groupBy(
        "outcome"
    )
    assert row_multiset(by_outcome.sum("n_input_rows", "n_panel_rows")) == row_multiset(
        [
            ("kept", 7, 8),
            ("no_year", 1, 0),
            ("early_year", 1, 0),
            ("no_flag", 1, 0),
            ("unresolved", 2, 0),
        ]
    )


def test_custom_alias_overrides_default(spark, register):
    aliases = table(spark, ALIAS_SCHEMA, [("north korea", "prk"), ("sudan", "sdn")])
    names = table(spark, "name string", zip(["North Korea", "Laos", "Sudan"]))
    expected = [
        ("North Korea", "prk"),
        ("Laos", "lao"),
        ("Sudan", "sdn"),
        ("Sudan", "sdn"),
    ]
    assert row_multiset(
        CountryLookup(register, aliases).resolve(names, "name", "code")
    ) == row_multiset(expected)
    without_defaults = CountryLookup(register, aliases, default_aliases={})
    assert ("Laos", None) in row_multiset(
        without_defaults.resolve(names, "name", "code")
    )


def test_default_aliases_map_normalized_names_to_three_letter_codes():
    assert len(DEFAULT_ALIASES) == 50
    for name, code in DEFAULT_ALIASES.items():
        assert name.isascii() and name.islower() and len(code) == 3


def test_lookup_reports_work_without_alias_table(dyads, register):
    lookup = CountryLookup(register)
    assert row_multiset(validate_lookup(lookup)) == row_multiset(
        [("repeated_name", "Sudan")]
    )
    assert row_multiset(suggest_aliases(dyads, lookup)) == row_multiset(
        [("CHILE", "chile", "chl", "name", 0)]
    )


def test_treaty_pairs_use_latest_record_per_direction(spark):
    early = datetime(2003, 1, 1)
    late = datetime(2004, 1, 1)
    records = [
        (2002, "b", "a", 1, early),
        (2002, "b", "a", 0, late),
        (2003, "a", "b", 0, late),
        (2003, "a", "b", 1, late),
        (2003, "b", "a", 0, early),
        (2003, "a", "a", 1, early),
    ]
    schema = (
        "year int, country1 string, country2 string, rta int, recorded_at timestamp_ntz"
    )
    assert row_multiset(
        pairs.treaty_pairs(table(spark, schema, records))
    ) == row_multiset([(2002, "a", "b", 0, 1, False), (2003, "a", "b", 1, 2, True)])


def test_missing_year_splits_spell_with_unobserved_boundaries(spark):
    history = {2002: 1, 2003: 0, 2004: 1, 2005: 1, 2007: 1, 2008: 0, 2009: 1}
    df = table(
        spark, PAIR_SCHEMA, [(year, "a", "b", rta) for year, rta in history.items()]
    )
    assert row_multiset(
        pairs.build_agreement_spells(df).drop(*pairs.PAIR_KEY)
    ) == row_multiset(
        [
            (2002, 2002, False, True),
            (2004, 2005, True, False),
            (2007, 2007, False, True),
            (2009, 2009, True, False),
        ]
    )
    assert row_multiset(pairs.find_entry_years(df)) == row_multiset([("a", "b", 2004)])
