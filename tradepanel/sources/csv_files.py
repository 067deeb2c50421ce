"""Parse CSV files with differing headers into a single DataFrame of string columns.

Spark's CSV source applies one schema to all files by position, which silently swaps columns when
a file orders them differently. Instead, each file is passed in as one row with its ``content``,
then parsed and aligned by column name using built-in string functions, entirely in the JVM.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradepanel.functions.text import extract_first_group, snake_case, text_or_null
from tradepanel.operators.columns import columns_except
from tradepanel.schema import (
    DERIVED_COLUMNS,
    PROVENANCE_COLUMNS,
    REQUIRED_FIELDS,
    TARIFF_FIELDS,
)
from tradepanel.session import get_task_count

RECORDS_PER_BLOCK = 5000
MAX_FIELDS = 1000

# CSV grammar. A quote is special only at the start of a field. All quantifiers are possessive,
# so matching takes linear time and constant stack space regardless of field or file length.
_QUOTED_TEXT_PATTERN = '(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_TEXT_PATTERN}"?+)?+[^,\n]*+'
# Fast path that avoids matching field by field. Only an odd-length run of quotes opens or closes a
# field, and a run that follows text cannot open one. A line is therefore a complete record if it
# has no such run or its last one follows text. One linear-time backtracking pass checks this.
_SINGLE_LINE_RECORD_PATTERN = r'(?:[^\n]*[^",\n]")??(?:[^"\n]+|"")*+(?![^\n])'
RECORD_PATTERN = (
    rf"(?>{_SINGLE_LINE_RECORD_PATTERN}|{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)"
)
_NEXT_RECORD_PATTERN = rf"(?:[ \t\r]*+\n)*+(?=[ \t\r]*+[^\n])({RECORD_PATTERN})"
HEADER_PATTERN = rf"\A\ufeff?+{_NEXT_RECORD_PATTERN}"
# Matches a record whose quoted fields contain no commas or quotes, so its quotes can be stripped.
_REDUNDANT_QUOTES_PATTERN = r'\A(?:"[^",]*",|[^",]*,)*+(?:"[^",]*")?+[^",]*+\z'


def filter_tariff_csv_files(files_df: DataFrame) -> DataFrame:
    """Keep only tariff files, identified by a name ending in uppercase ``CSV``."""
    return files_df.where(F.col("file_path").endswith("CSV")).select(
        "file_path", "content"
    )


def scan_csv_files(
    files_df: DataFrame, fields: Sequence[str] = TARIFF_FIELDS
) -> DataFrame:
    """Parse the tariff files into one row per data record, with its source ``file_path``."""
    return parse_csv(filter_tariff_csv_files(files_df), fields)


def parse_csv(
    files_df: DataFrame,
    fields: Sequence[str],
    records_per_block: int = RECORDS_PER_BLOCK,
) -> DataFrame:
    """Explode each file's ``content`` into one row per data record, keeping the other columns.

    ``fields`` are header names in snake case. Values are trimmed strings; empty, ``NA`` and
    missing values become null. Blank lines and a leading byte order mark are skipped.

    Files are split into blocks of ``records_per_block`` records and repartitioned before parsing,
    so one very large file does not cause task skew.
    """
    metadata_cols = columns_except(files_df, ["content"])
    field_indices = F.array(
        *(F.array_position("_header", name) - 1 for name in fields)
    ).cast("array<int>")
    body = F.regexp_replace("content", HEADER_PATTERN, "")
    blocks = F.regexp_extract_all(
        body, F.lit(rf"\G(?:\n{RECORD_PATTERN}){{1,{records_per_block}}}+"), 0
    )
    blocks_df = (
        files_df.withColumn("_header", parse_header_names(F.col("content")))
        .withColumn("_slots", field_indices)
        .select(
            *metadata_cols, "_slots", F.posexplode(blocks).alias("_block_no", "_block")
        )
        # Parsing is CPU-heavy relative to the input size, so AQE would use too few tasks.
        .repartition(get_task_count(files_df.sparkSession), *metadata_cols, "_block_no")
    )
    records = F.regexp_extract_all("_block", F.lit(rf"\G{_NEXT_RECORD_PATTERN}"), 1)
    # Split inside the generator so downstream filters do not re-evaluate the split per record.
    records_df = blocks_df.select(
        *metadata_cols,
        "_slots",
        F.explode(F.transform(records, _split_record)).alias("_values"),
    )
    return records_df.select(
        *metadata_cols,
        *(
            text_or_null(F.get("_values", F.col("_slots")[index])).alias(name)
            for index, name in enumerate(fields)
        ),
    )


def parse_header_names(content: Column) -> Column:
    """Return a file's header names in snake case, or null if the file has no records."""
    return F.transform(
        _split_record(extract_first_group(content, HEADER_PATTERN)), snake_case
    )


def count_records(content: Column) -> Column:
    """Count the data records in a file."""
    body = F.regexp_replace(content, rf"{HEADER_PATTERN}|\A\ufeff", "")
    return F.coalesce(
        F.regexp_count(body, F.lit(rf"\G{_NEXT_RECORD_PATTERN}")), F.lit(0)
    ).cast("long")


def discover_fields(files_df: DataFrame) -> list[str]:
    """Return the standard tariff fields, followed by any other fields found in the headers."""
    names_df = files_df.select(
        F.explode(parse_header_names(F.col("content"))).alias("name")
    ).distinct()
    header_names = {row.name for row in names_df.take(MAX_FIELDS + 1)}
    if len(header_names) > MAX_FIELDS:
        raise ValueError(
            f"the headers have over {MAX_FIELDS} names; do some files lack a header?"
        )
    return with_standard_fields(sorted(header_names - {""}))


def with_standard_fields(extra_fields: Iterable[str]) -> list[str]:
    """Append ``extra_fields`` to the standard tariff fields, rejecting reserved column names."""
    fields = list(dict.fromkeys([*TARIFF_FIELDS, *extra_fields]))
    if conflicts := sorted(set(fields) & {*PROVENANCE_COLUMNS, *DERIVED_COLUMNS}):
        raise ValueError(
            f"the jobs make columns named {', '.join(conflicts)} themselves"
        )
    return fields


def summarize_header_layouts(files_df: DataFrame) -> DataFrame:
    """Return each distinct tariff file header with its file count and missing or extra columns."""
    headers_df = filter_tariff_csv_files(files_df).select(
        parse_header_names(F.col("content")).alias("names")
    )
    layouts_df = headers_df.groupBy("names").agg(F.count("names").alias("n_files"))
    required = F.lit(list(REQUIRED_FIELDS))
    return layouts_df.where(F.col("n_files") > 0).select(
        F.array_join("names", ",").alias("layout"),
        "n_files",
        F.array_join(F.sort_array(F.array_except(required, "names")), ",").alias(
            "missing_columns"
        ),
        F.array_join(F.sort_array(F.array_except("names", required)), ",").alias(
            "extra_columns"
        ),
    )


def _split_record(record: Column) -> Column:
    """Split a CSV record into an array of unquoted values."""
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD_PATTERN})"), 1
    )
    return (
        F.when(~record.contains('"'), F.split(record, ","))
        .when(
            record.rlike(_REDUNDANT_QUOTES_PATTERN),
            F.split(F.replace(record, F.lit('"')), ","),
        )
        .otherwise(F.transform(raw_fields, _unquote))
    )


def _unquote(field: Column) -> Column:
    pattern = rf'(?s)\A"({_QUOTED_TEXT_PATTERN})"?(.*)'
    quoted_text, trailing_text = (
        F.regexp_extract(field, pattern, group) for group in (1, 2)
    )
    unquoted = F.concat(F.replace(quoted_text, F.lit('""'), F.lit('"')), trailing_text)
    return F.when(field.startswith('"'), unquoted).otherwise(field)
