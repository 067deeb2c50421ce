"""Column-level cleaning steps. Each returns the raw value alongside the transformed value."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradepanel.countries.aliases import DEFAULT_ALIASES
from tradepanel.functions import codes, numbers, text
from tradepanel.schema import REVISION_COLUMNS
from tradepanel.tables import Tables


def str_lower(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert country names to lowercase."""
    return Tables(spark, data_dir).dyads.select(
        "country1", F.lower("country1").alias("lowered")
    )


def ascii_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize country names to the ASCII-folded form used for alias matching."""
    folded = text.ascii_fold(F.col("country1"))
    return Tables(spark, data_dir).dyads.select("country1", folded.alias("folded_name"))


def recode_with_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map country names to codes using the default aliases, falling back to the folded name."""
    folded = F.col("folded_name")
    recoded = codes.recode(folded, DEFAULT_ALIASES, default=folded)
    return ascii_fold(spark, data_dir).select("country1", recoded.alias("recoded"))


def recode_or_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line's revision as a column of the concordance; null for unknown revisions."""
    concordance_col = codes.recode(F.col("nomen_code"), REVISION_COLUMNS)
    return Tables(spark, data_dir).lines.select(
        "nomen_code", concordance_col.alias("concordance_column")
    )


def str_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim leading and trailing whitespace from product codes."""
    trimmed = text.trim(F.col("product_code"))
    return Tables(spark, data_dir).lines.select(
        "product_code", trimmed.alias("trimmed")
    )


def to_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each line's year as an integer."""
    parsed = numbers.to_int(F.col("year"))
    return Tables(spark, data_dir).lines.select("year", parsed.alias("parsed"))


def to_double(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each line's simple average as a double."""
    parsed = numbers.to_double(F.col("simple_average"))
    return Tables(spark, data_dir).lines.select(
        "simple_average", parsed.alias("parsed")
    )


def regex_capture_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each file name's last underscore-enclosed token, falling back to the full name."""
    file_name = text.base_name(F.col("file_path"))
    token = F.regexp_replace(file_name, r"(?s)\A.*_([^_]+)_.*\z", "$1")
    return Tables(spark, data_dir).lines.select("file_path", token.alias("token"))


def regex_replace_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all non-digit characters from product codes."""
    digits = F.regexp_replace("product_code", "[^0-9]", "")
    return Tables(spark, data_dir).lines.select("product_code", digits.alias("digits"))


def reporter_from_filename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the reporter code from each line's file name."""
    reporter = codes.reporter_from_filename(F.col("file_path"))
    return Tables(spark, data_dir).lines.select(
        "file_path", reporter.alias("reporter_iso3")
    )


def fix_legacy_iso(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each cleaned line's source reporter code to its current ISO code."""
    current_iso = codes.fix_legacy_iso(F.col("reporter_iso3"))
    return Tables(spark, data_dir).cleaned.select(
        "reporter_iso3", current_iso.alias("reporter_iso")
    )


def derive_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all tariff lines with their derived columns, before the minimum year filter."""
    return Tables(spark, data_dir).parsed


def range_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate ``year=`` partition names from each trade reporter's first year to its last."""
    years = F.sequence(F.min("year"), F.max("year")).alias("years")
    year_ranges_df = Tables(spark, data_dir).trade.groupBy("reporter_iso").agg(years)
    partition_name = F.concat(F.lit("year="), F.col("year").cast("string")).alias(
        "folder"
    )
    return year_ranges_df.withColumn("year", F.explode("years")).select(
        "reporter_iso", partition_name
    )
