"""Cluster tariff schedules into regimes with similar rate distributions."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradepanel.operators.ordering import first_n_rows
from tradepanel.schema import RATE_TOLERANCE, SCHEDULE_KEY
from tradepanel.storage.scratch import materialize, materialize_with_count

# Upper bounds of the rate bands, in percent. The last band has no upper bound.
BAND_LIMITS = (0, 5, 10, 15, 25)
BAND_SHARE_COLUMNS = [f"band_{band}" for band in range(len(BAND_LIMITS) + 1)]

_MAX_STARTS = 20
_MAX_ITERATIONS = 300


def compute_band_shares(rates: DataFrame) -> DataFrame:
    """Compute each schedule's feature vector: the share of its products in each rate band."""
    band = sum(
        (F.col("rate") - limit > RATE_TOLERANCE).cast("int") for limit in BAND_LIMITS
    )
    shares = [
        F.avg((F.col("band") == i).cast("int")).alias(name)
        for i, name in enumerate(BAND_SHARE_COLUMNS)
    ]
    return rates.withColumn("band", band).groupBy(*SCHEDULE_KEY).agg(*shares)


def cluster_tariff_regimes(rates: DataFrame, k: int = 5, n_init: int = 2) -> DataFrame:
    """Assign each schedule a k-means ``cluster`` and compute its ``distance`` to the centroid.

    Produces ``k`` non-empty clusters, or one per distinct feature vector if there are fewer. Of
    ``n_init`` runs, the one with the lowest sum of squared distances is used.
    """
    schedules = materialize(compute_band_shares(rates), "schedules")
    points, n_points = materialize_with_count(
        schedules.groupBy(*BAND_SHARE_COLUMNS).count(), "points"
    )
    if n_points <= k:
        labels = first_n_rows(points, BAND_SHARE_COLUMNS, k).withColumn(
            "cluster", F.col("position") - 1
        )
    else:
        labels = _fit_k_means(points, k, n_init)
    labels = labels.select(*BAND_SHARE_COLUMNS, "count", F.col("cluster").cast("int"))
    centroids = labels.groupBy("cluster").agg(
        *(
            (F.sum(F.col(s) * F.col("count")) / F.sum("count")).alias(f"mean_{s}")
            for s in BAND_SHARE_COLUMNS
        )
    )
    distance = F.sqrt(
        sum(
            (F.col(share) - F.col(f"mean_{share}")) ** 2 for share in BAND_SHARE_COLUMNS
        )
    )
    return (
        schedules.join(labels, BAND_SHARE_COLUMNS)
        .join(centroids, "cluster")
        .select(*SCHEDULE_KEY, "cluster", distance.alias("distance"))
    )


def _fit_k_means(points: DataFrame, k: int, n_init: int) -> DataFrame:
    """Cluster the weighted points. Runs with an empty cluster do not count toward ``n_init``."""
    points = points.withColumn(
        "features", array_to_vector(F.array(*BAND_SHARE_COLUMNS))
    )
    estimator = KMeans(
        k=k,
        weightCol="count",
        predictionCol="cluster",
        maxIter=_MAX_ITERATIONS,
        tol=2e-3,
    )
    models = []
    for seed in range(_MAX_STARTS):
        model = estimator.setSeed(seed).fit(points)
        if model.summary.numIter >= _MAX_ITERATIONS:
            raise ArithmeticError(
                f"k-means did not converge in {_MAX_ITERATIONS} iterations"
            )
        cluster_sizes = model.summary.clusterSizes
        if len(cluster_sizes) == k and all(cluster_sizes):
            models.append(model)
        if len(models) == n_init:
            break
    if not models:
        raise ArithmeticError(f"k-means found no {k} non-empty clusters")
    return min(models, key=lambda model: model.summary.trainingCost).transform(points)
