"""Check that each query with a SQL definition returns the same rows as that SQL in DuckDB."""

import pytest

from tests.support import assert_same_table, run_sql
from tradepanel.catalog import available_queries
from tradepanel.definitions import build_definition_sql, list_definition_names

QUERIES = available_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if name in list_definition_names()]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_definition_on_sample_data(spark, data_dir, name):
    assert_same_table(
        QUERIES[name](spark, data_dir), run_sql(build_definition_sql(name), data_dir)
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_definition_on_edge_cases(spark, odd_dir, name):
    assert_same_table(
        QUERIES[name](spark, odd_dir), run_sql(build_definition_sql(name), odd_dir)
    )


def test_definition_names_are_unique():
    assert len(set(list_definition_names())) == len(list_definition_names())


def test_unknown_definition_raises_key_error():
    with pytest.raises(KeyError):
        build_definition_sql("no_such_query")
