"""Mix sources to target weights using systematic sampling.

Within a source, documents are assigned consecutive intervals whose lengths are their expected copy
counts. The intervals are shifted by a single random offset, and a document is sampled once for each
integer in its interval, so its copy count is the expected count rounded down or up. Documents are
sorted by size, which keeps a source's sampled word count within about one longest document of its
target.

Sizes are word counts, 0 for null text. A null source is treated like any other. A source with no
weight or no words contributes nothing. Duplicate rows are separate documents. Results are
deterministic across runs.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradepanel.llm.common.rows import (
    materialize_with_row_ids,
    unnest_columns,
    with_prefix_sum,
    nest_columns,
)
from tradepanel.llm.common.words import word_count
from tradepanel.operators.joins import natural_left_join, prevent_broadcast
from tradepanel.operators.ordering import number_rows
from tradepanel.storage.scratch import materialize, create_small_table

Weights = DataFrame | Mapping[str | None, float]

# Fixed-point units per copy. Integer sums do not depend on how the rows are partitioned.
_FIXED_POINT_SCALE = 10**12


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    total_share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Return the ``columns`` (default: all) of every document with its sampling plan.

    Adds the document's ``size``, its source's ``source_size`` and ``target``, ``taken`` (words
    sampled) and ``copies``. ``weights`` is a mapping or a DataFrame of ``source`` and ``weight``;
    see :func:`compute_source_targets` for the other parameters.
    """
    plan_df = _build_mix_plan(docs, weights, total_share, max_repeats, seed, columns)
    sampled_words = F.col("size") * F.col("copies")
    return unnest_columns(
        plan_df,
        "size",
        "source_size",
        "target",
        taken=sampled_words,
        copies=F.col("copies"),
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    total_share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return the mixed dataset, with each row repeated by its ``copies`` from :func:`plan_mix`."""
    sampled_df = _build_mix_plan(
        docs, weights, total_share, max_repeats, seed, None
    ).where(F.col("copies") > 0)
    return unnest_columns(
        sampled_df.select("row", F.explode(F.sequence(F.lit(1), "copies")))
    )


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign weights from ``cycle`` round-robin to the sources in code point order, nulls last."""
    ranked_df = number_rows(docs.select("source").distinct(), ["source"])
    cycle_index = ((F.col("position") - 1) % len(cycle)).cast("int")
    return ranked_df.select(
        "source", F.get(F.lit(list(map(float, cycle))), cycle_index).alias("weight")
    )


def compute_source_targets(
    sources_df: DataFrame, total_share: float, max_repeats: int
) -> DataFrame:
    """Add each source's ``target`` word count to a DataFrame of ``source_size`` and ``weight``.

    A budget of ``total_share`` times the total word count is allocated by weight. Each target is
    capped at ``max_repeats`` times its source size, and the excess is redistributed until no target
    exceeds its cap.
    """
    if total_share < 0 or max_repeats < 1:
        raise ValueError(
            "the total share must not be negative, nor the repeats below 1"
        )
    sources_df = materialize(sources_df, "sources")
    weight = F.col("weight")
    cap = F.col("source_size") * max_repeats
    weighted_df = sources_df.where(weight > 0)
    budget = total_share * (sources_df.agg(F.sum("source_size")).first()[0] or 0)
    words_per_weight = 0.0
    # This terminates: words_per_weight only increases, and each increase but the last caps another source.
    while True:
        is_capped = cap <= weight * words_per_weight
        totals_df = weighted_df.agg(
            F.sum(F.when(is_capped, cap)), F.sum(F.when(~is_capped, weight))
        )
        capped_words, uncapped_weight = totals_df.first()
        if (
            not uncapped_weight
            or (budget - (capped_words or 0)) / uncapped_weight <= words_per_weight
        ):
            break
        words_per_weight = (budget - (capped_words or 0)) / uncapped_weight
    target = F.when(weight > 0, F.least(weight * words_per_weight, cap)).otherwise(0.0)
    return sources_df.withColumn("target", target)


def sample_systematically(
    df: DataFrame, order_cols: Sequence[str], seed: int
) -> DataFrame:
    """Add a sampled ``copies`` count to rows with a non-null ``stratum`` and ``expected`` copies."""
    units = (F.col("expected") * _FIXED_POINT_SCALE).cast("decimal(20, 0)")
    cumulative_df = with_prefix_sum(
        df.withColumn("units", units), "units", "stratum", order_cols
    )
    start = F.col("total_before") + F.pmod(
        F.xxhash64(F.lit(seed), "stratum"), F.lit(_FIXED_POINT_SCALE)
    )
    bounds = start, start + F.col("units")
    start_floor, end_floor = (
        F.call_function("div", bound, F.lit(_FIXED_POINT_SCALE)) for bound in bounds
    )
    return cumulative_df.select(*df.columns, (end_floor - start_floor).alias("copies"))


def _build_mix_plan(
    docs: DataFrame,
    weights: Weights,
    total_share: float,
    max_repeats: int,
    seed: int,
    columns: Sequence[str] | None,
) -> DataFrame:
    if not isinstance(weights, DataFrame):
        weights = create_small_table(
            docs.sparkSession, "source string, weight double", weights.items()
        )
    weights = weights.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    derived_cols = {
        "source": F.col("source"),
        "size": word_count(F.col("text")),
        "draw": F.xxhash64(F.lit(seed), "doc_id", "text"),
    }
    sized_df = materialize_with_row_ids(
        nest_columns(docs, columns, **derived_cols), "sized"
    )
    source_sizes_df = sized_df.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets_df = compute_source_targets(
        natural_left_join(source_sizes_df, weights), total_share, max_repeats
    )

    expected_copies = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    population_df = natural_left_join(sized_df.drop("row"), targets_df)
    population_df = population_df.withColumns(
        {"stratum": F.xxhash64("source"), "expected": expected_copies}
    )
    copies_df = sample_systematically(
        population_df.drop("source", "weight"), ["size", "draw", "row_id"], seed
    )
    return prevent_broadcast(sized_df.select("row_id", "row")).join(copies_df, "row_id")
