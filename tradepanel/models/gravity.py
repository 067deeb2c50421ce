"""Gravity models that estimate the effects of treaties and tariffs on trade."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradepanel.models.fixed_effects import fit_least_squares
from tradepanel.models.poisson import fit_poisson
from tradepanel.storage.scratch import create_small_table


def fit_gravity_regression(gravity: DataFrame) -> DataFrame:
    """Regress log imports on ``rta`` and ``log_tariff`` with importer, exporter and year fixed effects.

    ``log_tariff`` is ln(1 + mfn_rate / 100), so its coefficient is a price elasticity. Both
    coefficients are null if either is not identified.
    """
    valid_df = gravity.where((F.col("import_value") > 0) & (F.col("mfn_rate") >= 0))
    observations = valid_df.withColumns(
        {
            "log_imports": F.ln("import_value"),
            "log_tariff": F.log1p(F.col("mfn_rate") / 100),
        }
    )
    terms = ["rta", "log_tariff"]
    fit = fit_least_squares(
        observations, "log_imports", terms, ["importer", "exporter", "year"]
    )
    rows = [
        (term, (fit.coefficients or {}).get(term), fit.n_observations) for term in terms
    ]
    schema = "term string, coefficient double, n_observations long"
    return create_small_table(gravity.sparkSession, schema, rows)


def fit_gravity_poisson(bilateral: DataFrame) -> DataFrame:
    """Estimate the effect of an agreement on total trade by Poisson regression.

    The model includes pair and year fixed effects and keeps zero flows. The estimate is null if it
    is not unique and finite, for example when no pair's agreement status ever changes.
    """
    fit = fit_poisson(bilateral, "trade_value", "rta", ["importer", "exporter"])
    effect_percent = (
        None if fit.coefficient is None else 100 * math.expm1(fit.coefficient)
    )
    return create_small_table(
        bilateral.sparkSession,
        "term string, coefficient double, effect_percent double, n_observations long, n_pairs long",
        [("rta", fit.coefficient, effect_percent, fit.n_observations, fit.n_units)],
    )
