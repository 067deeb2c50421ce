import random
from itertools import permutations, product

import pytest

from tests.support import row_multiset, table
from tradepanel.trade import deflection


@pytest.mark.parametrize("task_sizes", [(), (7, 20)])
def test_undercut_rates_are_independent_of_task_size(spark, task_sizes):
    rng = random.Random(1)
    years = (2002, 2003)
    countries = "abcdeZé"
    keys = [
        key for key in product(years, countries, "pqrstuvwxyz") if rng.random() < 0.7
    ]
    rates = {key: rng.choice([0, 1e-10, 2, 2 + 1e-10, 2 + 1e-8, 9]) for key in keys}
    pairs = product(years, permutations([*countries, "no rates"], 2))
    links = [(year, *pair) for year, pair in pairs if rng.random() < 0.5]
    expected = []
    for (year, importer, code), rate in rates.items():
        partners = [iso for iso in countries if (year, importer, iso) in links]
        partner_rates = {iso: rates.get((year, iso, code), rate) for iso in partners}
        if lower_rates := {
            iso: partner_rate
            for iso, partner_rate in partner_rates.items()
            if rate - partner_rate > 1e-9
        }:
            min_rate = min(lower_rates.values())
            min_rate_partner = min(
                iso
                for iso, partner_rate in lower_rates.items()
                if partner_rate - min_rate <= 1e-9
            )
            expected.append(
                (
                    year,
                    importer,
                    code,
                    rate,
                    len(lower_rates),
                    min_rate,
                    min_rate_partner,
                )
            )
    rows = [(*key, rate) for key, rate in rates.items()]
    actual_df = deflection.find_undercut_rates(
        table(
            spark, "year int, importer string, commodity_code string, rate double", rows
        ),
        table(spark, "year int, importer string, exporter string", links),
        *task_sizes,
    )
    assert expected and row_multiset(actual_df) == row_multiset(expected)
