"""Synthetic test corpora and pure-Python references for word splitting and similarity."""

import random
import re
import string
from fractions import Fraction
from itertools import combinations

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import table
from tradepanel.definitions import build_definition_sql

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "ba de ki lo mu na pe ri so tu vé wö".split()


def generate_text(seed: object, num_words: int) -> str:
    """Generate deterministic text of random pseudo-words mixed with English stop words."""
    rng = random.Random(str(seed))
    return " ".join(
        (
            rng.choice(["the", "a", "is", "of", "and"])
            if rng.random() < 0.25
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        )
        for _ in range(num_words)
    )


def replace_random_words(text: str, seed: object, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words in the text with new ones."""
    rng = random.Random(str(seed))
    tokens = text.split()
    for index in rng.sample(range(len(tokens)), num_edits):
        tokens[index] = f"edit{rng.getrandbits(32)}"
    return " ".join(tokens)


# (doc_id, text, source) rows covering nulls, blanks, duplicates, extreme ids and a very long text.
EDGE_CASE_ROWS = [
    (1, None, "a"),
    (2, "", None),
    (3, " \t\r\n\x0b\x0c ", "a"),
    (4, "One", "b"),
    (5, " one\n", "b"),
    (6, "É é\N{NO-BREAK SPACE}x \x00 \x1c 你好 😀 <|endoftext|>", "é"),
    (7, generate_text("twice", 60), "a"),
    (7, generate_text("twice", 60), "a"),
    (8, generate_text("same id", 60), None),
    (8, generate_text("other text", 60), "b"),
    (None, generate_text("twice", 60), "a"),
    (None, generate_text("no id", 30), "b"),
    (None, None, None),
    (-(2**63), generate_text("same id", 60), "B"),
    (2**63 - 1, "x" * 5000, "b"),
    (0, generate_text("long", 120_000), "a"),
]

# Extra column names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = (
    "row row_id range position size Score kept digest shard slot draw origin winner length ids "
    "grade copies target weight offset set elements head cut repeats graded _range a.b"
).split()


def documents(spark: SparkSession, rows, num_partitions: int = 3) -> DataFrame:
    """Create a repartitioned DataFrame from (doc_id, text) or (doc_id, text, source) rows."""
    padded_rows = [(*row, "web")[:3] for row in rows]
    return table(
        spark, "doc_id long, text string, source string", padded_rows
    ).repartition(num_partitions)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS)
    )


def assert_extra_columns_preserved(rows: list, replaced: str = "") -> None:
    """Assert that all conflicting columns are preserved, except those listed in ``replaced``."""
    for row in rows:
        assert len({name.lower() for name in row.__fields__}) == len(row)
        extra_columns = {
            name for name, value in row.asDict().items() if value == "extra"
        }
        assert extra_columns == set(CONFLICTING_COLUMNS) - set(replaced.split())


def read_sample_rows(data_dir: str, table_name: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_reference_query(query_name: str, data_dir: str, **tables: pa.Table) -> pa.Table:
    """Run the named SQL definition against the sample documents in DuckDB."""
    with duckdb.connect() as connection:
        tables["documents"] = pq.read_table(f"{data_dir}/documents.parquet")
        for view_name, arrow_table in tables.items():
            connection.register(view_name, arrow_table)
        return pa.table(connection.sql(build_definition_sql(query_name)))


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))


def shingle_set(text: str | None, width: int) -> frozenset:
    tokens = words(text)
    starts = range(max(len(tokens) - width + 1, 1) if tokens else 0)
    return frozenset(tuple(tokens[start : start + width]) for start in starts)


def brute_force_similar_pairs(
    sets: list, similarity: float
) -> dict[tuple[int, int], float]:
    """Compare all pairs and return the Jaccard similarity of index pairs meeting the threshold."""
    threshold = Fraction(str(similarity))
    return {
        (i, j): len(a & b) / len(a | b)
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if a and len(a & b) >= threshold * len(a | b)
    }


def components(ids: list, sets: list, similarity: float) -> tuple[list, int]:
    """Return the minimum id in each row's connected component, and the number of components."""
    groups = [{index} for index in range(len(ids))]
    for i, j in brute_force_similar_pairs(sets, similarity):
        for index in (merged := groups[i] | groups[j]):
            groups[index] = merged
    min_ids = [
        min((ids[i] for i in group if ids[i] is not None), default=None)
        for group in groups
    ]
    return min_ids, len({min(group) for group in groups})
