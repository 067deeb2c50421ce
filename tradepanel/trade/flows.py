"""Clean and aggregate reported trade flows for joining to the panels."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradepanel.operators.columns import require_columns
from tradepanel.schema import PANEL_REVISION, REVISION_COLUMNS, STUDY_YEARS

FLOW_KEY = ("year", "importer", "exporter")

# The trade source reports all products in HS 2002.
TRADE_REVISION = "H2"

_TOTAL_LEVEL = 0
_PRODUCT_LEVEL = 6


def build_product_imports(
    trade: DataFrame,
    concordance: DataFrame,
    years: tuple[int, int] = STUDY_YEARS,
    target_revision: str = PANEL_REVISION,
) -> DataFrame:
    """Aggregate imports by year, pair and product in the target HS revision, preserving totals.

    If a code maps to several target codes, its value is split equally among them. The value of an
    unmapped code is assigned to a null ``commodity_code``.
    """
    code_mapping = (
        concordance.select(
            REVISION_COLUMNS[TRADE_REVISION], REVISION_COLUMNS[target_revision]
        )
        .toDF("reported_code", "commodity_code")
        .dropna()
        .distinct()
        .withColumn("n_parts", F.count("*").over(Window.partitionBy("reported_code")))
    )
    imports = _filter_valid_reports(
        trade, _PRODUCT_LEVEL, ["import"], years
    ).withColumnsRenamed(
        {
            "reporter_iso": "importer",
            "partner_iso": "exporter",
            "commodity_code": "reported_code",
        }
    )
    allocated_value = F.col("trade_value_usd") / F.coalesce("n_parts", F.lit(1))
    return (
        imports.join(code_mapping, "reported_code", "left")
        .groupBy(*FLOW_KEY, "commodity_code")
        .agg(F.sum(allocated_value).alias("import_value"))
    )


def build_bilateral_totals(
    trade: DataFrame, years: tuple[int, int] = STUDY_YEARS
) -> DataFrame:
    """Return total trade per year and directed pair, as reported by each side.

    ``trade_value`` prefers the importer's report, because customs monitor imports more closely.
    """
    is_import = F.col("trade_flow") == "import"
    value = F.col("trade_value_usd")
    reporter = F.col("reporter_iso")
    partner = F.col("partner_iso")
    return (
        _filter_valid_reports(trade, _TOTAL_LEVEL, ["import", "export"], years)
        .groupBy(
            "year",
            F.when(is_import, reporter).otherwise(partner).alias("importer"),
            F.when(is_import, partner).otherwise(reporter).alias("exporter"),
        )
        .agg(
            F.sum(F.when(is_import, value)).alias("reported_imports"),
            F.sum(F.when(~is_import, value)).alias("reported_exports"),
        )
        .withColumn("trade_value", F.coalesce("reported_imports", "reported_exports"))
    )


def compute_mirror_gaps(totals: DataFrame) -> DataFrame:
    """Compare each importer's yearly reports with its partners', for flows reported by both sides.

    ``gap_share`` is the sum of absolute differences (so that opposite gaps cannot cancel out)
    divided by the sum of both reports. It ranges from 0 (exact match) to 1 (maximum discrepancy).
    """
    imports = F.col("reported_imports")
    exports = F.col("reported_exports")
    return (
        totals.where(imports.isNotNull() & exports.isNotNull())
        .groupBy("year", "importer")
        .agg(
            F.count("*").alias("n_flows"),
            F.sum(imports).alias("reported_imports"),
            F.sum(exports).alias("reported_exports"),
            F.try_divide(
                F.sum(F.abs(imports - exports)), F.sum(imports + exports)
            ).alias("gap_share"),
        )
    )


def _filter_valid_reports(
    trade: DataFrame, level: int, flow_types: list[str], years: tuple[int, int]
) -> DataFrame:
    """Return deduplicated, non-negative reports of trade between two different countries."""
    require_columns(
        trade, ("partner_iso", "commodity_code", "trade_value_usd"), "trade_flows"
    )
    return trade.where(
        (F.col("aggregate_level") == level)
        & F.col("trade_flow").isin(flow_types)
        & F.col("year").between(*years)
        & (F.col("trade_value_usd") >= 0)
        & (F.col("reporter_iso") != F.col("partner_iso"))
    ).distinct()
