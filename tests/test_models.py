"""Validate each model against a dense fit with explicit dummy variables, or against held-out data."""

import hashlib
import math
import random
from itertools import product

import numpy as np
import pandas as pd
import pytest

from tests.support import (
    PAIR_SCHEMA,
    RATE_SCHEMA,
    row_multiset,
    get_reference_rows,
    table,
)
from tradepanel.models import (
    counterfactual,
    formation,
    gravity,
    imputation,
    queries,
    regimes,
)
from tradepanel.models.fixed_effects import fit_least_squares

OBSERVATION_SCHEMA = (
    "importer string, exporter string, year int, x double, z double, y double"
)
BILATERAL_SCHEMA = (
    "year int, importer string, exporter string, trade_value long, rta int"
)
EFFECTS = ["importer", "exporter", "year"]


def build_design_matrix(pdf: pd.DataFrame, regressors, fixed_effects) -> np.ndarray:
    return np.hstack(
        [pdf[regressors], pd.get_dummies(pdf[fixed_effects].astype(str))]
    ).astype(float)


def dense_least_squares(pdf: pd.DataFrame, outcome, regressors) -> list[float]:
    solution = np.linalg.lstsq(
        build_design_matrix(pdf, regressors, EFFECTS), pdf[outcome]
    )[0]
    return solution[: len(regressors)].tolist()


def dense_poisson(pdf: pd.DataFrame) -> tuple[float, int, int]:
    pdf = pdf.assign(pair=pdf.importer + "|" + pdf.exporter)
    for group_col in ("pair", "year"):
        pdf = pdf[pdf.groupby(group_col).trade_value.transform("max") > 0]
    design = build_design_matrix(pdf, ["rta"], ["pair", "year"])
    values = pdf.trade_value.to_numpy(float)
    fitted = (values + pdf.groupby("pair").trade_value.transform("mean").to_numpy()) / 2
    for _ in range(25):
        working_response = np.log(fitted) + values / fitted - 1
        weights = np.sqrt(fitted)
        solution = np.linalg.lstsq(
            design * weights[:, None], working_response * weights
        )[0]
        fitted = np.exp(design @ solution)
    return solution[0], len(pdf), pdf.pair.nunique()


def observations(compute_z) -> list[tuple]:
    """Generate rows for two disconnected groups of countries, plus one singleton observation."""
    rng = random.Random(8)
    rows = [("lone", "alone", 1999, 1.0, compute_z(1.0, "lone", 1999), 3.0)]
    for countries in ("abcde", "vwxyz"):
        for importer, exporter, year in product(
            countries, countries, range(2002, 2006)
        ):
            for _ in range(rng.choice([0, 0, 1, 3])):
                x = rng.random()
                z = compute_z(x, importer, year)
                rows.append(
                    (importer, exporter, year, x, z, 2 * x - z + rng.gauss(year % 3, 1))
                )
    return rows


def generate_high_cardinality_rows() -> list[tuple]:
    """Generate sparse trade observations for 1,100 importers and 1,000 exporters."""
    rng, rows = random.Random(3), []
    for i in range(9000):
        importer = i % 1100
        exporter = rng.randrange(1000)
        year = rng.randrange(5)
        x = rng.random() + importer % 3
        z = rng.random() + exporter % 4
        y = 2 * x - z + math.sin(importer) + math.cos(exporter) + rng.gauss(year, 1)
        rows.append((str(importer), str(exporter), year, x, z, y))
    return rows


@pytest.mark.parametrize(
    "rows",
    [observations(lambda x, *_: math.sin(40 * x)), generate_high_cardinality_rows()],
    ids=["few", "many"],
)
def test_least_squares_matches_dense_solution(spark, rows):
    df = table(spark, OBSERVATION_SCHEMA, rows)
    fit = fit_least_squares(df, "y", ["x", "z"], EFFECTS)
    expected = dense_least_squares(df.toPandas(), "y", ["x", "z"])
    assert list(fit.coefficients.values()) == pytest.approx(expected, rel=1e-8)


@pytest.mark.parametrize(
    "z_of",
    [
        pytest.param(lambda x, importer, year: 0.0, id="zero"),
        pytest.param(lambda x, importer, year: 0.1, id="constant"),
        pytest.param(
            lambda x, importer, year: ord(importer[0]) / 7 + year / 3, id="absorbed"
        ),
        pytest.param(lambda x, importer, year: 3 * x + year % 2, id="collinear"),
    ],
)
def test_coefficients_are_none_when_not_identified(spark, z_of):
    df = table(spark, OBSERVATION_SCHEMA, observations(z_of))
    assert fit_least_squares(df, "y", ["x", "z"], EFFECTS).coefficients is None


def test_gravity_regression(spark, any_dir):
    pdf = pd.DataFrame(get_reference_rows("gravity_table", any_dir))
    pdf = pdf[(pdf.import_value > 0) & (pdf.mfn_rate >= 0)]
    pdf = pdf.assign(
        y=np.log(pdf.import_value), log_tariff=np.log1p(pdf.mfn_rate / 100)
    )
    terms = ["rta", "log_tariff"]
    expected = zip(terms, dense_least_squares(pdf, "y", terms), strict=True)
    assert queries.gravity_regression(spark, any_dir).collect() == [
        (term, pytest.approx(value, rel=1e-7), len(pdf)) for term, value in expected
    ]


def assert_poisson_matches_reference(estimate_df, pdf: pd.DataFrame):
    coefficient, *counts = dense_poisson(pdf)
    approx_values = [
        pytest.approx(value, rel=1e-6)
        for value in (coefficient, 100 * np.expm1(coefficient))
    ]
    assert estimate_df.collect() == [("rta", *approx_values, *counts)]


def test_gravity_poisson(spark, data_dir):
    pdf = pd.DataFrame(get_reference_rows("bilateral_trade_panel", data_dir))
    assert_poisson_matches_reference(queries.gravity_poisson(spark, data_dir), pdf)


def bilateral(spark, *pairs):
    """Build a panel from one list of (trade_value, rta) per pair; None marks an unreported year."""
    rows = [
        (year, str(pair_id), "x", *observation)
        for pair_id, history in enumerate(pairs)
        for year, observation in enumerate(history, 2002)
        if observation
    ]
    return table(spark, BILATERAL_SCHEMA, rows)


def test_poisson_handles_zero_flows_missing_years_and_large_effect(spark):
    panel_df = bilateral(
        spark,
        [(1, 0), (0, 0), (9000, 1), (0, 1)],
        [(10**9, 0), (10**8, 0), (3 * 10**9, 0), (0, 0)],
        [None, (5, 1), (7, 1), None],
        [(0, 0), (0, 1), (0, 1), (0, 1)],
    )
    assert_poisson_matches_reference(
        gravity.fit_gravity_poisson(panel_df), panel_df.toPandas()
    )


@pytest.mark.parametrize(
    "pairs",
    [
        pytest.param([], id="no rows"),
        pytest.param([[(0, 0), (0, 1)]], id="only zeros"),
        pytest.param([[(1, 0), (2, 0)], [(3, 1), (5, 1)]], id="no status changes"),
        pytest.param([[(1, 0), (2, 1)], [(3, 0), (5, 1)]], id="all change together"),
        pytest.param(
            [[(0, 0), (2, 1)], [(3, 0), (5, 0)]], id="trade only under the agreement"
        ),
        pytest.param(
            [[(2, 0), (0, 1)], [(3, 0), (5, 0)]], id="no trade under the agreement"
        ),
        pytest.param(
            [[(2, 0), (4, 1)], [(3, 0), (0, 0)]], id="the comparison stops trading"
        ),
    ],
)
def test_poisson_returns_null_without_unique_finite_mle(spark, pairs):
    (estimate,) = gravity.fit_gravity_poisson(bilateral(spark, *pairs)).collect()
    assert estimate.coefficient is None and estimate.effect_percent is None


def test_formation_model(spark, any_dir):
    rta_status, partners = {}, {}
    for pair in get_reference_rows("treaty_pairs", any_dir):
        year, country_a, country_b = key = (
            pair["year"],
            pair["country_a"],
            pair["country_b"],
        )
        rta_status[key] = pair["rta"]
        for country, partner in ((country_a, country_b), (country_b, country_a)):
            partners.setdefault((year, country), set()).update([partner] * pair["rta"])
    rows = []
    for year, country_a, country_b in sorted(
        key for key, rta in rta_status.items() if rta == 0
    ):
        partners_a = partners[year, country_a]
        partners_b = partners[year, country_b]
        label = rta_status.get((year + 1, country_a, country_b))
        rows.append(
            (
                year,
                country_a,
                country_b,
                len(partners_a & partners_b),
                len(partners_a) + len(partners_b),
                label,
            )
        )

    features = np.array([(1, math.log1p(row[3]), math.log1p(row[4])) for row in rows])
    labels = np.array([row[5] for row in rows], dtype=float)
    x = features[~np.isnan(labels)]
    y = labels[~np.isnan(labels)]
    weights = np.zeros(3)
    penalty = np.diag([0.0, 1, 1])
    for _ in range(40):
        p = 1 / (1 + np.exp(-x @ weights))
        hessian = (x.T * p * (1 - p)) @ x + penalty
        weights += np.linalg.solve(hessian, x.T @ (y - p) - penalty @ weights)

    actual = sorted(queries.treaty_formation_model(spark, any_dir).collect())
    assert [row[:6] for row in actual] == rows
    expected = 1 / (1 + np.exp(-features @ weights))
    np.testing.assert_allclose([row.probability for row in actual], expected, rtol=1e-4)


def test_formation_probability_is_null_with_single_label_class(spark):
    pairs_df = table(spark, PAIR_SCHEMA, [(2002, "a", "b", 0), (2003, "a", "b", 0)])
    assert row_multiset(
        formation.predict_formation_probabilities(pairs_df)
    ) == row_multiset(
        [(2002, "a", "b", 0, 0, 0, None), (2003, "a", "b", 0, 0, None, None)]
    )


def test_regime_clusters_are_compact_and_converged(spark, any_dir):
    rates = pd.DataFrame(get_reference_rows("tariff_rates", any_dir))
    bands = np.searchsorted(np.array(regimes.BAND_LIMITS) + 1e-9, rates.rate)
    points = pd.crosstab([rates.year, rates.reporter_iso], bands, normalize="index")
    result = queries.tariff_regime_clusters(spark, any_dir).toPandas()
    assert len(result) == len(points)
    result = result.set_index(["year", "reporter_iso"]).loc[points.index]
    centroids = points.groupby(result.cluster.to_numpy()).mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    centroid_distances = np.linalg.norm(
        points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assigned_distances = centroid_distances[np.arange(len(points)), result.cluster]
    np.testing.assert_allclose(result.distance, assigned_distances, atol=1e-9)
    assert (assigned_distances - centroid_distances.min(axis=1)).max() <= 0.01
    assert (assigned_distances**2).sum() <= 0.6 * (
        (points - points.mean()) ** 2
    ).to_numpy().sum()


def test_one_cluster_per_distinct_point_when_fewer_than_k(spark):
    rows = [(2002, "a", "01", 0.0), (2002, "b", "01", 1e-10), (2002, "c", "01", 30.0)]
    clusters_df = regimes.cluster_tariff_regimes(table(spark, RATE_SCHEMA, rows))
    assert row_multiset(clusters_df) == row_multiset(
        [(2002, "a", 1, 0), (2002, "b", 1, 0), (2002, "c", 0, 0)]
    )


def test_imputation_recovers_rates_before_and_after_tariff_cut(spark):
    def true_rate(year: int, product_code: int) -> float:
        return product_code + (20.0 if year < 2005 else 10.0)

    held_out_keys = {(2004, 1), (2005, 2), (2002, 3), (2007, 4)}
    rows = [
        (
            year,
            "usa",
            str(code),
            None if (year, code) in held_out_keys else true_rate(year, code),
        )
        for year, code in product(range(2002, 2008), range(9))
    ]
    expected = [
        (year, "usa", str(code), true_rate(year, code)) for year, code in held_out_keys
    ]
    assert row_multiset(
        imputation.predict_rates(table(spark, RATE_SCHEMA, rows))
    ) == row_multiset(expected)


def test_imputation_falls_back_to_non_negative_rate_for_unseen_keys(spark):
    observed_rows = [(2002, "usa", code, 4.0) for code in "abc"] + [
        (2002, "chl", "a", 6.0)
    ]
    invalid_rows = [(2002, "per", "a", -1.0), (2003, "per", "a", math.inf)]
    expected = [
        (2002, "chl", "new", 6.0),
        (2002, "new", "a", 4.0),
        (2004, "per", "a", 4.0),
    ]
    null_rate_rows = [(*row[:3], None) for row in expected]
    predicted_df = imputation.predict_rates(
        table(spark, RATE_SCHEMA, observed_rows + invalid_rows + null_rate_rows)
    )
    assert row_multiset(predicted_df) == row_multiset(expected)
    cold_start_df = imputation.predict_rates(table(spark, RATE_SCHEMA, null_rate_rows))
    assert row_multiset(cold_start_df) == row_multiset(
        (*row[:3], 0.0) for row in expected
    )


@pytest.mark.parametrize(
    ("module", "query"),
    [
        (regimes, queries.tariff_regime_clusters),
        (formation, queries.treaty_formation_model),
    ],
)
def test_fit_raises_on_non_convergence(spark, tiny_dir, monkeypatch, module, query):
    monkeypatch.setattr(module, "_MAX_ITERATIONS", 1)
    with pytest.raises(ArithmeticError, match="did not converge"):
        query(spark, tiny_dir)


def test_counterfactual_trade_preserves_country_totals(spark, data_dir):
    pdf = queries.treaty_counterfactual_trade(spark, data_dir).toPandas()
    expected = (pdf.trade_value * np.exp(-dense_poisson(pdf)[0] * pdf.rta)).to_numpy()
    np.testing.assert_allclose(pdf.direct_value, expected, 1e-6)
    group_ids_by_side = [
        pdf.groupby(["year", side]).ngroup().to_numpy()
        for side in ("importer", "exporter")
    ]
    totals_by_side = [
        np.bincount(group_ids, pdf.trade_value) for group_ids in group_ids_by_side
    ]
    for group_ids, totals in (
        list(zip(group_ids_by_side, totals_by_side, strict=True)) * 20_000
    ):
        expected = (
            expected
            * (totals / np.maximum(np.bincount(group_ids, expected), 1e-300))[group_ids]
        )
    np.testing.assert_allclose(pdf.counterfactual_value, expected, 2e-4)


def test_counterfactual_is_null_without_estimate(spark):
    simulated_df = counterfactual.estimate_counterfactual_trade(
        bilateral(spark, [(5, 1), (0, 1)])
    )
    assert row_multiset(
        simulated_df.select("direct_value", "counterfactual_value")
    ) == row_multiset([(None, None)] * 2)
