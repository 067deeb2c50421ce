"""Data quality reports for country lookups: unresolved names, suggested aliases, bad entries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradepanel.countries.names import CountryLookup, explode_country_names
from tradepanel.functions.text import ascii_fold
from tradepanel.operators.edit_distance import join_within_distance
from tradepanel.operators.joins import anti_join
from tradepanel.operators.ordering import first_row_per_key
from tradepanel.operators.reshape import union_by_name


def find_unresolved_names(dyads: DataFrame, lookup: CountryLookup) -> DataFrame:
    """Find names that resolve to no code. Their records are dropped from the treaty panel."""
    name_stats = (
        explode_country_names(dyads)
        .groupBy("country_name")
        .agg(
            F.count("*").alias("n_mentions"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
        )
    )
    with_alias = lookup.with_alias_code(name_stats, "country_name", "alias_code")
    without_alias = with_alias.where(F.col("alias_code").isNull()).drop("alias_code")
    register_df = _drop_missing_codes(lookup.register).withColumnRenamed(
        "country_name_english", "country_name"
    )
    return anti_join(without_alias, register_df, ["country_name"])


def suggest_aliases(
    dyads: DataFrame, lookup: CountryLookup, max_distance: int = 2
) -> DataFrame:
    """Fuzzy match each unresolved name to the closest known name within ``max_distance`` edits.

    Ties are broken by preferring aliases to register names, then by name and code, ascending.
    """
    unresolved_df = (
        find_unresolved_names(dyads, lookup)
        .select(
            "country_name", F.trim(ascii_fold(F.col("country_name"))).alias("spelling")
        )
        .where(F.col("spelling") != "")
    )
    sources = {"name": _normalize_register(lookup.register), "alias": lookup.aliases}
    known_df = union_by_name(
        table.select(
            F.col("folded_name").alias("matched_name"),
            "country_iso",
            F.lit(source).alias("source"),
        )
        for source, table in sources.items()
        if table is not None
    )
    candidates_df = join_within_distance(
        unresolved_df, "spelling", known_df, "matched_name", max_distance
    )
    order_by = ["distance", "source", "matched_name", "country_iso"]
    return first_row_per_key(candidates_df, ["country_name"], order_by).drop("spelling")


def validate_lookup(lookup: CountryLookup) -> DataFrame:
    """Find entries that would duplicate, drop or miscode treaty records.

    Returns one (``check_name``, ``subject``) row per finding.
    """
    name_counts = lookup.register.groupBy(
        F.col("country_name_english").alias("subject")
    ).agg(F.count("*").alias("n_rows"), F.count("country_iso").alias("n_codes"))
    findings = {
        "repeated_name": name_counts.where(F.col("n_rows") > 1),
        "missing_code": name_counts.where(F.col("n_codes") < F.col("n_rows")),
    }
    if lookup.aliases is not None:
        aliases = lookup.aliases.select(
            F.col("folded_name").alias("subject"),
            F.col("country_iso").alias("alias_code"),
        )
        same_name = F.col("subject") == F.col("folded_name")
        same_code = F.col("alias_code") == F.col("country_iso")
        register = _normalize_register(lookup.register)
        findings["alias_overrides"] = aliases.join(
            register, same_name & ~same_code, "left_semi"
        )
        findings["alias_unknown_code"] = aliases.join(register, same_code, "left_anti")
    return union_by_name(
        df.select(F.lit(check).alias("check_name"), "subject")
        for check, df in findings.items()
    )


def _drop_missing_codes(register: DataFrame) -> DataFrame:
    return register.select("country_name_english", "country_iso").dropna(
        subset="country_iso"
    )


def _normalize_register(register: DataFrame) -> DataFrame:
    normalized_name = ascii_fold(F.col("country_name_english"))
    return _drop_missing_codes(register).select(
        normalized_name.alias("folded_name"), "country_iso"
    )
