"""Decompose trade growth into extensive (new or dropped products) and intensive margins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradepanel.trade.flows import FLOW_KEY
from tradepanel.trade.policy import with_treaty_status


def compute_growth_margins(imports: DataFrame, pairs: DataFrame) -> DataFrame:
    """Aggregate each flow's new, dropped and continuing products, with both years' ``rta``.

    Each year is compared with the previous one, using only products with a non-null code and a
    positive value. A year with no such products is treated as unreported, so neither it nor the
    following year produces a row.
    """
    value = F.col("import_value")
    year = F.col("year")
    null_value = F.lit(None).cast("double")
    comparison_structs = (
        F.struct(
            comparison_year.alias("year"), before.alias("before"), after.alias("after")
        )
        for comparison_year, before, after in (
            (year, null_value, value),
            (year + 1, value, null_value),
        )
    )
    products = (
        imports.where(F.col("commodity_code").isNotNull() & (value > 0))
        .select(
            "importer",
            "exporter",
            "commodity_code",
            F.inline(F.array(*comparison_structs)),
        )
        .groupBy(*FLOW_KEY, "commodity_code")
        .agg(F.sum("before").alias("before"), F.sum("after").alias("after"))
    )
    is_new = F.isnull("before")
    is_dropped = F.isnull("after")
    is_continuing = ~is_new & ~is_dropped
    count_conditions = {
        "n_new": is_new,
        "n_dropped": is_dropped,
        "n_kept": is_continuing,
    }
    sum_exprs = {
        "new_value": F.when(is_new, F.col("after")),
        "dropped_value": F.when(is_dropped, F.col("before")),
        "kept_before": F.when(is_continuing, F.col("before")),
        "kept_after": F.when(is_continuing, F.col("after")),
    }
    margins = products.groupBy(*FLOW_KEY).agg(
        *(
            F.count_if(condition).alias(name)
            for name, condition in count_conditions.items()
        ),
        *(F.sum(expr.otherwise(0.0)).alias(name) for name, expr in sum_exprs.items()),
    )
    in_both_years = F.col("n_kept") + F.least("n_new", "n_dropped") > 0
    lagged_pairs = pairs.withColumn("year", year.cast("long") + 1)
    with_previous_rta = with_treaty_status(margins.where(in_both_years), lagged_pairs)
    with_previous_rta = with_previous_rta.drop("rta_observed").withColumnRenamed(
        "rta", "previous_rta"
    )
    return with_treaty_status(with_previous_rta, pairs).select(
        *FLOW_KEY, "rta", "previous_rta", *count_conditions, *sum_exprs
    )
