"""Join trade flows to the applicable treaties and tariffs, and compute policy metrics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradepanel.tariffs.panel import PANEL_KEY
from tradepanel.treaties.pairs import PAIR_KEY, find_entry_years, unordered_pair


def with_treaty_status(flows: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add ``rta`` (0 if the pair has no record for that year) and ``rta_observed``."""
    status = pairs.select("year", *PAIR_KEY, F.col("rta").alias("recorded_rta"))
    return (
        flows.withColumns(unordered_pair("importer", "exporter"))
        .join(status, ["year", *PAIR_KEY], "left")
        .select(
            *flows.columns,
            F.coalesce("recorded_rta", F.lit(0)).alias("rta"),
            F.col("recorded_rta").isNotNull().alias("rta_observed"),
        )
    )


def build_bilateral_panel(totals: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return total trade per year and directed pair, with the pair's treaty status."""
    return with_treaty_status(totals, pairs).drop("rta_observed")


def gravity_table(imports: DataFrame, pairs: DataFrame, rates: DataFrame) -> DataFrame:
    """Enrich product-level imports with the pair's treaty status and the importer's ``mfn_rate``.

    Both lookups are unique on their join keys, so the left joins neither drop nor duplicate rows.
    """
    with_status = with_treaty_status(imports, pairs)
    join_key = ["year", "importer", "commodity_code"]
    mfn_rates = rates.select(*PANEL_KEY, "rate").toDF(*join_key, "mfn_rate")
    return with_status.join(mfn_rates, join_key, "left").select(
        *with_status.columns, "mfn_rate"
    )


def compute_trade_weighted_tariffs(gravity: DataFrame) -> DataFrame:
    """Compute each importer's yearly import-weighted tariff and share of imports under agreements.

    ``rate_after_treaties`` assumes that imports from treaty partners are duty-free.
    """
    value = F.col("import_value")
    under_treaty = F.col("rta") == 1
    duty = value * F.col("mfn_rate")
    rated_value = _sum_where(F.col("mfn_rate").isNotNull(), value)
    return gravity.groupBy("year", "importer").agg(
        F.sum(value).alias("import_value"),
        rated_value.alias("rated_value"),
        F.try_divide(F.sum(duty), rated_value).alias("weighted_rate"),
        F.try_divide(_sum_where(~under_treaty, duty), rated_value).alias(
            "rate_after_treaties"
        ),
        F.try_divide(_sum_where(under_treaty, value), F.sum(value)).alias(
            "treaty_share"
        ),
    )


def run_event_study(totals: DataFrame, pairs: DataFrame, horizon: int = 5) -> DataFrame:
    """Compute the mean log change in trade for the years before and after an agreement starts.

    The baseline for each direction of a pair is its own value in the year before the start.
    """
    relative_year = F.col("relative_year")
    value = F.col("trade_value")
    direction_window = Window.partitionBy(*PAIR_KEY, "importer")
    return (
        totals.where(value > 0)
        .withColumns(unordered_pair("importer", "exporter"))
        .join(find_entry_years(pairs), list(PAIR_KEY))
        .withColumn("relative_year", F.col("year") - F.col("entry_year"))
        .where(F.abs(relative_year) <= horizon)
        .withColumn(
            "base_value",
            F.max(F.when(relative_year == -1, value)).over(direction_window),
        )
        .where(F.col("base_value").isNotNull())
        .groupBy("relative_year")
        .agg(
            F.count("*").alias("n_flows"),
            F.avg(F.ln(value / F.col("base_value"))).alias("mean_log_change"),
        )
    )


def _sum_where(condition: Column, value: Column) -> Column:
    return F.coalesce(F.sum(F.when(condition, value)), F.lit(0.0))
