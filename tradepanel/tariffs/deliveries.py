"""Comparing the deliveries of a schedule, which may come again, unchanged or revised."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradepanel.operators.columns import move_to_front
from tradepanel.operators.hot_keys import split_hot_keys
from tradepanel.operators.ordering import first_row_per_key, top_rows_per_key
from tradepanel.operators.periods import build_value_periods
from tradepanel.products.crosswalk import PRODUCT_KEY
from tradepanel.schema import SCHEDULE_KEY
from tradepanel.storage.scratch import materialize
from tradepanel.tariffs.cleaning import with_current_reporter

# These columns identify a delivery of a schedule, and order deliveries from old to new.
DELIVERY_KEY = ("received_at", "file_path")
ARRIVAL_ORDER = (*DELIVERY_KEY, "line_no")
RATE_KEY = (*SCHEDULE_KEY, *PRODUCT_KEY)


def get_first_delivered_records(cleaned: DataFrame) -> DataFrame:
    """The row that arrived first for each year, reporter and product, with codes as delivered."""
    key = ["year", "reporter_iso3", *PRODUCT_KEY]
    return move_to_front(
        first_row_per_key(cleaned, key, ARRIVAL_ORDER, rebalance=True), *key
    )


def diff_latest_delivery(cleaned: DataFrame) -> DataFrame:
    """The products that each schedule's latest delivery added, removed or changed."""
    lines = with_current_reporter(cleaned).dropna(subset=list(RATE_KEY))
    deliveries = lines.select(
        *SCHEDULE_KEY, F.struct(*DELIVERY_KEY).alias("delivery")
    ).distinct()
    last_two = (
        top_rows_per_key(deliveries, SCHEDULE_KEY, [F.desc("delivery")], 2)
        .groupBy(*SCHEDULE_KEY)
        .agg(F.min("delivery").alias("old"), F.max("delivery").alias("new"))
        .where(F.col("old") != F.col("new"))
        .unpivot(list(SCHEDULE_KEY), ["old", "new"], "side", "delivery")
        .select(*SCHEDULE_KEY, "side", "delivery.*")
    )
    # Once stored, these few rows have a known size, and the lines need no shuffle to meet them.
    last_two = materialize(last_two, "deliveries")
    old_line = F.when(F.col("side") == "old", F.col("line_no"))
    new_line = F.when(F.col("side") == "new", F.col("line_no"))
    products = (
        lines.join(last_two, [*SCHEDULE_KEY, *DELIVERY_KEY])
        .groupBy(*RATE_KEY)
        .agg(
            F.count(old_line).alias("n_old"),
            F.count(new_line).alias("n_new"),
            F.max_by("simple_average", old_line).alias("old_rate"),
            F.max_by("simple_average", new_line).alias("new_rate"),
        )
    )
    change_type = (
        F.when(F.col("n_old") == 0, "added")
        .when(F.col("n_new") == 0, "removed")
        .when(~F.col("old_rate").eqNullSafe(F.col("new_rate")), "changed")
    )
    changes = products.select(
        *RATE_KEY, change_type.alias("change_type"), "old_rate", "new_rate"
    )
    return changes.where(F.col("change_type").isNotNull())


def filter_valid_rates(cleaned: DataFrame) -> DataFrame:
    """The lines that give a rate to an identifiable reporter and product."""
    lines = with_current_reporter(cleaned).select(
        *RATE_KEY, *ARRIVAL_ORDER, "simple_average"
    )
    return lines.dropna(subset=[*RATE_KEY, "simple_average"])


def rate_observations(delivered: DataFrame) -> DataFrame:
    """One line per rate and moment of receipt: the last line of the last file.

    ``delivered`` is read more than once, so it should be a scratch table.
    """
    key = [*RATE_KEY, "received_at"]
    last_first = [F.desc("file_path"), F.desc("line_no")]
    usual, hot = split_hot_keys(delivered, key)
    # Dealt by key, the lines are sorted after their only shuffle, and never as a whole scan.
    lasts = first_row_per_key(usual.repartition(*key), key, last_first)
    return lasts.unionByName(first_row_per_key(hot, key, last_first, rebalance=True))


def rate_versions(observations: DataFrame) -> DataFrame:
    """Every version of each rate, with the period in which it was the latest one received."""
    received_at, *ties = ARRIVAL_ORDER
    return build_value_periods(
        observations, RATE_KEY, received_at, "simple_average", ties
    )
