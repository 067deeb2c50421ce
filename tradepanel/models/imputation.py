"""Imputation of missing tariff rates.

Tariffs change rarely and in discrete steps, so a missing rate nearly always equals one of a few
candidates: the product's rate in the nearest earlier or later year, or its schedule's median rate.
Averaging the candidates would produce rates that no country charges and would propagate occasional
outliers that are 100 times too large. Instead, the model learns the best candidate for each gap
category by leave-one-out evaluation on the known rates.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradepanel.schema import SCHEDULE_KEY
from tradepanel.storage.scratch import materialize, materialize_with_metrics
from tradepanel.tariffs.panel import PANEL_KEY
from tradepanel.tariffs.series import SERIES_KEY

# Cap errors at this many percentage points so that data entry errors do not dominate the loss.
ERROR_CAP = 50

_LONG_GAP_YEARS = 3


def impute_rates(panel: DataFrame) -> DataFrame:
    """Predict the panel's ``missing`` rates and a ``holdout`` set of known rates for validation.

    One sixteenth of the known rates, selected by a hash of the key, is excluded from training.
    """
    key_string = F.concat_ws("|", *(F.col(name).cast("string") for name in PANEL_KEY))
    actual = F.col("actual_rate")
    kind = F.when(actual.isNull(), "missing").when(
        F.md5(key_string).startswith("0"), "holdout"
    )
    rates = (
        panel.dropna(subset=list(PANEL_KEY))
        .groupBy(*PANEL_KEY)
        .agg(F.avg("simple_average").alias("actual_rate"))
        .select(*PANEL_KEY, kind.alias("kind"), actual)
    )
    return predict_rates(
        rates.withColumn("rate", F.when(F.col("kind").isNull(), actual))
    )


def predict_rates(rates: DataFrame) -> DataFrame:
    """Return the rows with a null ``rate``, adding a ``predicted_rate`` learnt from the other rows.

    Predictions are always finite and non-negative, even for an unseen reporter or product.
    """
    known_rate = F.when(
        (F.col("rate") >= 0) & (F.col("rate") < float("inf")), F.col("rate")
    )
    median = F.percentile_approx("known", 0.5, 1000)
    features_df, metrics = materialize_with_metrics(
        _with_nearest_known_rates(rates.withColumn("known", known_rate)),
        "rates",
        median=median,
    )
    schedule_stats = features_df.groupBy(*SCHEDULE_KEY).agg(
        F.coalesce(median, F.lit(metrics["median"] or 0.0)).alias("typical"),
        F.signum(
            _neighbour_match_share("earlier") - _neighbour_match_share("later")
        ).alias("leaning"),
    )
    candidates = features_df.join(
        materialize(schedule_stats, "schedules"), list(SCHEDULE_KEY)
    ).withColumns({"situation": _gap_category(), "guesses": _candidate_predictions()})
    best_candidates = _select_best_candidates(
        candidates.where(F.col("known").isNotNull())
    )
    prediction = F.get("guesses", F.coalesce("best", F.lit(0)))
    return (
        candidates.where(F.col("rate").isNull())
        .join(best_candidates, "situation", "left")
        .select(*rates.drop("rate").columns, prediction.alias("predicted_rate"))
    )


def _with_nearest_known_rates(rates: DataFrame) -> DataFrame:
    """Add the nearest earlier and later known rates, and the gap to each in years."""
    known_year = F.when(F.col("known").isNotNull(), F.col("year"))
    columns = {}
    for side, order in (("earlier", F.asc("year")), ("later", F.desc("year"))):
        window = Window.partitionBy(*SERIES_KEY).orderBy(order)
        preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
        nearest_year = F.last(known_year, ignorenulls=True).over(preceding_rows)
        columns[side] = F.last("known", ignorenulls=True).over(preceding_rows)
        columns[f"{side}_gap"] = F.abs(F.col("year") - nearest_year)
    return rates.withColumns(columns)


def _neighbour_match_share(side: str) -> Column:
    return F.avg((F.col("known") == F.col(side)).cast("int"))


def _gap_category() -> Column:
    """Categorise a row by its gaps to the neighbouring known rates, their trend and ``leaning``.

    ``leaning`` is the neighbour that the schedule's rates match more often. Countries change many
    rates at once, so it indicates whether the year falls before or after a change.
    """
    capped_gaps = [
        F.when(F.col(gap) > _LONG_GAP_YEARS, _LONG_GAP_YEARS)
        .otherwise(F.col(gap))
        .alias(gap)
        for gap in ("earlier_gap", "later_gap")
    ]
    return F.struct(
        *capped_gaps,
        F.signum(F.col("earlier") - F.col("later")).alias("trend"),
        "leaning",
    )


def _candidate_predictions() -> Column:
    """Return the candidate predictions. The first is the fallback for unseen gap categories."""
    low = F.least("earlier", "later")
    high = F.greatest("earlier", "later")
    return F.array(
        F.greatest(low, F.least(high, F.col("typical"))),
        F.coalesce("earlier", "later", "typical"),
        F.coalesce("later", "earlier", "typical"),
        F.col("typical"),
    )


def _select_best_candidates(training_df: DataFrame) -> DataFrame:
    """Return the index (``best``) of the candidate with the lowest total error per ``situation``."""
    error = F.least(F.abs(F.col("guess") - F.col("known")), F.lit(ERROR_CAP))
    return (
        training_df.select(
            "situation", "known", F.posexplode("guesses").alias("position", "guess")
        )
        .groupBy("situation", "position")
        # Sum integer hundredths so that totals are exact and ties do not depend on row order.
        .agg(F.sum(F.floor(100 * error)).alias("error"))
        .groupBy("situation")
        .agg(F.min(F.struct("error", "position"))["position"].alias("best"))
    )
