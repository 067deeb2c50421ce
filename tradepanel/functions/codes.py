"""Recode values with small literal mappings and extract country codes from file names."""

from collections.abc import Mapping
from itertools import chain

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tradepanel.functions.text import base_name, extract_first_group

# Maps legacy three-letter country codes still found in tariff files to their current codes.
LEGACY_ISO_CODES = {
    "rom": "rou",
    "tmp": "tls",
    "ser": "srb",
    "sud": "sdn",
    "zar": "cod",
}


def recode(
    value: Column, mapping: Mapping[str, str], default: Column | None = None
) -> Column:
    """Look up ``value`` in a small mapping, falling back to ``default`` (null if omitted)."""
    if not mapping:
        return F.lit(None).cast("string") if default is None else default
    map_literal = F.create_map(*map(F.lit, chain.from_iterable(mapping.items())))
    recoded = F.try_element_at(map_literal, value)
    return recoded if default is None else F.coalesce(recoded, default)


def fix_legacy_iso(code: Column) -> Column:
    """Replace a lowercase legacy country code with its current code. Other values are unchanged."""
    return recode(code, LEGACY_ISO_CODES, default=code)


def reporter_from_filename(path: Column) -> Column:
    """Extract the last token between underscores in a file name, lowercased, or null if none.

    For example, ``MFN_H2_ROM_2002.CSV`` returns ``rom``. Directory names are ignored.
    """
    # Fast path: the token is nearly always between the last two underscores, so no regex is needed.
    suffix = F.substring_index(path, "_", -2)
    needs_regex = (suffix == path) | suffix.contains("/") | suffix.startswith("_")
    regex_match = extract_first_group(base_name(path), r"(?s)\A.*_([^_]+)_")
    return F.lower(
        F.when(needs_regex, regex_match).otherwise(F.substring_index(suffix, "_", 1))
    )


def register_sql_functions(spark: SparkSession) -> None:
    """Register ``fix_legacy_iso(code)`` as a temporary SQL function in this session."""
    when_clauses = " ".join(
        f"WHEN '{old}' THEN '{new}'" for old, new in LEGACY_ISO_CODES.items()
    )
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION fix_legacy_iso(code STRING) RETURNS STRING "
        f"RETURN CASE code {when_clauses} ELSE code END"
    )
