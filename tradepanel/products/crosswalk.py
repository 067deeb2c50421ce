"""Map product codes from any HS revision to a target revision."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradepanel.functions.codes import recode
from tradepanel.operators.joins import natural_left_join
from tradepanel.schema import PANEL_REVISION, REVISION_COLUMNS, REVISIONS

PRODUCT_KEY = ("nomen_code", "product_code")


def target_column(target: str = PANEL_REVISION) -> str:
    """Return the crosswalk column name for a target revision, such as ``hs12_product_code``."""
    if target not in REVISION_COLUMNS:
        raise ValueError(
            f"unknown revision {target!r}; choose one of {', '.join(REVISIONS)}"
        )
    return f"{REVISION_COLUMNS[target]}_product_code"


def unpivot_concordance(
    concordance: DataFrame, target: str = PANEL_REVISION
) -> DataFrame:
    """Unpivot to one row per concordance row and non-target revision, keeping null codes."""
    target_col = target_column(target)
    source_revisions = {
        column: code for code, column in REVISION_COLUMNS.items() if code != target
    }
    unpivoted = concordance.unpivot(
        F.col(REVISION_COLUMNS[target]).alias(target_col),
        list(source_revisions),
        "source",
        "product_code",
    )
    revision = recode(F.col("source"), source_revisions)
    return unpivoted.select(revision.alias("nomen_code"), "product_code", target_col)


def hs_crosswalk(concordance: DataFrame, target: str = PANEL_REVISION) -> DataFrame:
    """Return the distinct mappings from every other revision's codes to the target revision."""
    return unpivot_concordance(concordance, target).distinct()


def map_product_codes(
    df: DataFrame, concordance: DataFrame, target: str = PANEL_REVISION
) -> DataFrame:
    """Add ``commodity_code``, each row's product code in the target revision.

    A code that splits yields one row per target code, and an unmapped code gets null. Codes already
    in the target revision pass through unvalidated. Rows with an unknown revision are dropped. The
    revision is part of the join key, so one join handles all revisions in a single pass.
    """
    target_col = target_column(target)
    valid_rows = df.where(F.col("nomen_code").isin(*REVISIONS))
    joined = natural_left_join(valid_rows, hs_crosswalk(concordance, target))
    is_target = F.col("nomen_code") == target
    commodity_code = F.when(is_target, F.col("product_code")).otherwise(
        F.col(target_col)
    )
    return joined.withColumn("commodity_code", commodity_code).drop(target_col)


def find_merged_codes(
    concordance: DataFrame, target: str = PANEL_REVISION, min_sources: int = 2
) -> DataFrame:
    """Find target codes with at least ``min_sources`` source codes in a revision, and list those."""
    return (
        hs_crosswalk(concordance, target)
        .dropna()
        .groupBy("nomen_code", target_column(target))
        .agg(
            F.count("*").alias("n_sources"),
            F.array_join(F.sort_array(F.collect_list("product_code")), ",").alias(
                "source_codes"
            ),
        )
        .where(F.col("n_sources") >= min_sources)
    )


def classify_link_cardinality(
    concordance: DataFrame, target: str = PANEL_REVISION
) -> DataFrame:
    """Classify each mapping as one-to-one, split, merge or many-to-many.

    A split copies a rate to several products; a merge gives one product several rates.
    """
    links = hs_crosswalk(concordance, target).dropna()
    with_counts = links.withColumns(
        {
            "n_targets": F.count("*").over(Window.partitionBy(*PRODUCT_KEY)),
            "n_sources": F.count("*").over(
                Window.partitionBy("nomen_code", target_column(target))
            ),
        }
    )
    is_split = F.col("n_targets") > 1
    is_merge = F.col("n_sources") > 1
    relation = (
        F.when(is_split & is_merge, "many_to_many")
        .when(is_split, "split")
        .when(is_merge, "merge")
        .otherwise("one_to_one")
    )
    return with_counts.withColumn("relation", relation)


def count_product_links(concordance: DataFrame) -> DataFrame:
    """Count each product's crosswalk rows (``n_links``) and non-null targets (``n_targets``)."""
    return (
        hs_crosswalk(concordance)
        .groupBy(*PRODUCT_KEY)
        .agg(F.count("*").alias("n_links"), F.count(target_column()).alias("n_targets"))
    )
