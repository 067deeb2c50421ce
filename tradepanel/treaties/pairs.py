"""Treaty status per year and unordered country pair, and its changes over time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradepanel.operators.yearly import (
    forward_fill_years,
    next_year_value,
    previous_year_value,
    spell_number,
)
from tradepanel.schema import STUDY_YEARS

PAIR_KEY = ("country_a", "country_b")


def unordered_pair(left_col: str, right_col: str) -> dict[str, Column]:
    """Return ``country_a`` and ``country_b`` expressions that put two codes in canonical order."""
    return {
        "country_a": F.least(left_col, right_col),
        "country_b": F.greatest(left_col, right_col),
    }


def treaty_pairs(timestamped_panel: DataFrame) -> DataFrame:
    """Deduplicate the timestamped panel to one row per year and pair of distinct countries.

    The latest record is kept for each direction, with ties broken by the higher ``rta`` flag. The
    pair has an agreement if either direction reports one.
    """
    # Pack timestamp and flag into one order-preserving number so Spark can avoid a sort aggregate.
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    epoch_micros = F.coalesce(
        F.timestamp_diff("MICROSECOND", epoch, "recorded_at"), F.lit(-(2**63))
    )
    recency_key = epoch_micros.cast("decimal(19, 0)") * 2**32 + F.col("rta")
    is_forward = F.col("country1") < F.col("country2")
    latest_flags = (
        timestamped_panel.where(F.col("country1") != F.col("country2"))
        .withColumns(unordered_pair("country1", "country2"))
        .groupBy(*PAIR_KEY, "year")
        .agg(
            F.max_by("rta", F.when(is_forward, recency_key)).alias("forward"),
            F.max_by("rta", F.when(~is_forward, recency_key)).alias("backward"),
        )
    )
    forward = F.col("forward")
    backward = F.col("backward")
    return latest_flags.select(
        "year",
        *PAIR_KEY,
        (forward.eqNullSafe(1) | backward.eqNullSafe(1)).cast("int").alias("rta"),
        (forward.isNotNull().cast("int") + backward.isNotNull().cast("int")).alias(
            "n_directions"
        ),
        F.coalesce(forward != backward, F.lit(False)).alias("directions_disagree"),
    )


def build_balanced_panel(
    pairs: DataFrame, years: tuple[int, int] = STUDY_YEARS
) -> DataFrame:
    """Expand each known pair to both directions and every year of the period.

    Missing years are forward-filled. Years before the pair's first record get a status of 0.
    """
    first_year, last_year = years
    filled = forward_fill_years(
        pairs.select("year", *PAIR_KEY, "rta"), PAIR_KEY, last_year, first_year
    )
    directions = [
        F.struct(F.col(left_col).alias("country1"), F.col(right_col).alias("country2"))
        for left_col, right_col in (PAIR_KEY, PAIR_KEY[::-1])
    ]
    return filled.where(F.col("year") >= first_year).select(
        "year",
        F.inline(F.array(*directions)),
        F.when(F.col("source_year") <= F.col("year"), F.col("rta"))
        .otherwise(0)
        .alias("rta"),
        (F.col("source_year") == F.col("year")).alias("observed"),
    )


def build_agreement_spells(pairs: DataFrame) -> DataFrame:
    """Return spells of consecutive years with an agreement, flagging observed starts and ends.

    A start or end is observed (uncensored) when the adjacent year has a record with no agreement.
    """
    in_force = pairs.withColumns(
        {
            "before": previous_year_value("rta", PAIR_KEY),
            "after": next_year_value("rta", PAIR_KEY),
        }
    ).where(F.col("rta") == 1)
    return (
        in_force.withColumn("starts", ~F.col("before").eqNullSafe(1))
        .withColumn("spell", spell_number("starts", PAIR_KEY))
        .groupBy(*PAIR_KEY, "spell")
        .agg(
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            F.bool_or(F.col("before").eqNullSafe(0)).alias("start_seen"),
            F.bool_or(F.col("after").eqNullSafe(0)).alias("end_seen"),
        )
        .drop("spell")
    )


def find_entry_years(pairs: DataFrame) -> DataFrame:
    """Return each pair's ``entry_year``, the earliest observed start of an agreement."""
    observed_starts = build_agreement_spells(pairs).where("start_seen")
    return observed_starts.groupBy(*PAIR_KEY).agg(
        F.min("first_year").alias("entry_year")
    )


def count_partners(pairs: DataFrame) -> DataFrame:
    """Count each country's partners per year, and those gained or lost since the previous year."""
    return (
        pairs.withColumn("change", F.col("rta") - previous_year_value("rta", PAIR_KEY))
        .withColumn("country_iso", F.explode(F.array(*PAIR_KEY)))
        .groupBy("year", "country_iso")
        .agg(
            F.count("*").alias("n_pairs"),
            F.count_if(F.col("rta") == 1).alias("n_partners"),
            F.count_if(F.col("change") == 1).alias("n_gained"),
            F.count_if(F.col("change") == -1).alias("n_lost"),
        )
    )
