"""Discovery of built-in queries: public functions in query modules that take (spark, data_dir)."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    "tradepanel.countries.queries",
    "tradepanel.incremental.queries",
    "tradepanel.models.queries",
    "tradepanel.plans.queries",
    "tradepanel.products.queries",
    "tradepanel.sources.queries",
    "tradepanel.steps.column_queries",
    "tradepanel.steps.storage_queries",
    "tradepanel.steps.table_queries",
    "tradepanel.streaming.queries",
    "tradepanel.tariffs.queries",
    "tradepanel.trade.queries",
    "tradepanel.treaties.queries",
)


def available_queries() -> dict[str, Query]:
    """Return all built-in queries keyed by name, ordered by module and then by definition order."""
    queries = {}
    for module_name in _QUERY_MODULES:
        members = vars(importlib.import_module(module_name)).items()
        queries |= {
            name: member for name, member in members if _is_query(member, module_name)
        }
    return queries


def _is_query(member: object, module_name: str) -> bool:
    return (
        inspect.isfunction(member)
        and member.__module__ == module_name
        and not member.__name__.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    )
