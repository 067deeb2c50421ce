"""Approximate aggregations using mergeable sketches, in one pass with fixed-size state per group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PERCENTILES = (10, 25, 50, 75, 90, 99)


def approx_coverage(cleaned_df: DataFrame, log2_registers: int = 15) -> DataFrame:
    """Estimate the distinct count of (reporter, revision, product), per year and overall.

    The overall estimate merges the yearly HyperLogLog sketches. The default size gives a standard
    error of about 0.6 percent.
    """
    key_cols = ["reporter_iso3", "nomen_code", "product_code"]
    yearly_df = (
        cleaned_df.dropna(subset=key_cols)
        .groupBy("year")
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg(F.xxhash64(*key_cols), log2_registers).alias("sketch"),
        )
    )
    periods = F.explode(F.array(F.col("year").cast("string"), F.lit("all")))
    return (
        yearly_df.withColumn("period", periods)
        .groupBy("period")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias(
                "approx_combinations"
            ),
        )
    )


def approx_quantiles(
    panel_df: DataFrame, percentiles: Sequence[int] = PERCENTILES, accuracy: int = 2000
) -> DataFrame:
    """Estimate rate percentiles for each year, with a rank error of at most ``1 / accuracy``."""
    fractions = [percentile / 100 for percentile in percentiles]
    yearly_df = panel_df.groupBy("year").agg(
        F.count("simple_average").alias("n_rates"),
        F.percentile_approx("simple_average", fractions, accuracy).alias("rates"),
    )
    percentile_rates = F.explode(F.map_from_arrays(F.lit(list(percentiles)), "rates"))
    quantiles_df = yearly_df.select(
        "year", "n_rates", percentile_rates.alias("percentile", "rate")
    )
    return quantiles_df.select("year", "percentile", "n_rates", "rate")


def approx_frequent_rates(cleaned_df: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find the rates that occur in at least ``min_share`` of all lines, with estimated counts.

    The frequent-items sketch is sized to keep the error below a tenth of ``min_share``. A cutoff at
    75% of ``min_share`` therefore gives no false negatives and no false positives below half of it.
    """
    cutoff = 0.75 * min_share
    # Add zero to normalize -0.0 to 0.0; the sketch would otherwise count them separately.
    rate = F.col("simple_average") + 0.0
    top_k = F.call_function(
        "approx_top_k", rate, F.lit(int(2 / cutoff)), F.lit(int(40 / min_share))
    )
    return (
        cleaned_df.agg(top_k.alias("top"), F.count("simple_average").alias("n_total"))
        .select(F.inline("top").alias("rate", "approx_rows"), "n_total")
        .where(
            F.col("rate").isNotNull()
            & (F.col("approx_rows") >= cutoff * F.col("n_total"))
        )
    )
