"""Query entry points that fit the models to the tables in an input directory."""

from pyspark.sql import DataFrame, SparkSession

from tradepanel.models import counterfactual, formation, gravity, imputation, regimes
from tradepanel.tables import Tables


def gravity_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress product-level imports on treaty status and tariffs."""
    return gravity.fit_gravity_regression(Tables(spark, data_dir).gravity)


def gravity_poisson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of an agreement on bilateral trade."""
    return gravity.fit_gravity_poisson(Tables(spark, data_dir).bilateral)


def treaty_counterfactual_trade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how trade would shift between partners if there were no agreements."""
    return counterfactual.estimate_counterfactual_trade(
        Tables(spark, data_dir).bilateral
    )


def impute_tariff_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict missing tariff rates, plus a holdout set for measuring accuracy."""
    return imputation.impute_rates(Tables(spark, data_dir).tariff_panel)


def tariff_regime_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster yearly tariff schedules into five regimes by their rate distributions."""
    return regimes.cluster_tariff_regimes(Tables(spark, data_dir).rates)


def treaty_formation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that a pair without an agreement has one in the next year."""
    return formation.predict_formation_probabilities(Tables(spark, data_dir).pairs)
