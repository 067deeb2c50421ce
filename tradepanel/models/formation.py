"""Link prediction for new trade agreements, using features of the treaty network."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradepanel.graphs.neighbours import count_common_neighbours
from tradepanel.operators.yearly import next_year_value
from tradepanel.storage.scratch import materialize, materialize_with_metrics
from tradepanel.treaties.network import build_treaty_edges
from tradepanel.treaties.pairs import PAIR_KEY

_PARTNER_COUNT_COLUMNS = ("common_partners", "total_partners")
_LABEL_COLUMN = "signed_next_year"
_MAX_ITERATIONS = 500


def predict_formation_probabilities(pairs: DataFrame) -> DataFrame:
    """Predict, for each pair and year without an agreement, the ``probability`` of one next year.

    Fits a logistic regression on ln(1 + common partners) and ln(1 + total partners), with an L2
    penalty of half the sum of squared coefficients. The probability is null unless the training
    data contain both classes.
    """
    candidates = materialize(build_formation_features(pairs), "candidates")
    return candidates.withColumn("probability", _fit_logistic_model(candidates))


def build_formation_features(pairs: DataFrame) -> DataFrame:
    """Return pairs without an agreement, with their partner counts and next year's status."""
    labelled = pairs.select(
        "year", *PAIR_KEY, "rta", next_year_value("rta", PAIR_KEY).alias(_LABEL_COLUMN)
    )
    labelled = materialize(labelled, "pairs")
    unlinked = (
        labelled.where(F.col("rta") == 0)
        .drop("rta")
        .toDF("year", "src", "dst", _LABEL_COLUMN)
    )
    return count_common_neighbours(
        unlinked, build_treaty_edges(labelled), ["year"]
    ).select(
        "year",
        F.col("src").alias("country_a"),
        F.col("dst").alias("country_b"),
        F.col("n_common").alias("common_partners"),
        (F.col("src_degree") + F.col("dst_degree")).alias("total_partners"),
        _LABEL_COLUMN,
    )


def _fit_logistic_model(candidates: DataFrame) -> Column:
    # The features are low-cardinality counts, so train on a few weighted rows instead of all pairs.
    training_df, totals = materialize_with_metrics(
        candidates.dropna(subset=_LABEL_COLUMN)
        .groupBy(*_PARTNER_COUNT_COLUMNS, _LABEL_COLUMN)
        .count(),
        "cases",
        rows=F.sum("count"),
        signed=F.sum(F.col("count") * F.col(_LABEL_COLUMN)),
    )
    if totals["signed"] in (None, 0, totals["rows"]):
        return F.lit(None).cast("double")
    features = [F.log1p(name) for name in _PARTNER_COUNT_COLUMNS]
    # MLlib regularises the mean loss, so divide the penalty on the summed loss by the row count.
    model = LogisticRegression(
        labelCol=_LABEL_COLUMN,
        weightCol="count",
        regParam=1 / totals["rows"],
        standardization=False,
        tol=1e-12,
        maxIter=_MAX_ITERATIONS,
    ).fit(training_df.withColumn("features", array_to_vector(F.array(*features))))
    if model.summary.totalIterations >= _MAX_ITERATIONS:
        raise ArithmeticError(
            f"the logistic fit did not converge in {_MAX_ITERATIONS} iterations"
        )
    coefficients = model.coefficients.toArray().tolist()
    log_odds = sum(
        (coef * x for coef, x in zip(coefficients, features, strict=True)),
        F.lit(model.intercept),
    )
    return 1 / (1 + F.exp(-log_odds))
