"""Reference SQL definitions for validating query results against a second engine.

Each definition is a DuckDB query in a ``sql`` directory next to the code it describes. It reads
the input tables by name and declares its dependencies on other definitions in a ``-- uses:`` line.
"""

from pathlib import Path

from tradepanel.countries.aliases import DEFAULT_ALIASES_SQL

_PACKAGE_DIR = Path(__file__).parent
_DEPENDENCY_PREFIX = "-- uses:"

# Queries that reuse another definition because they compute the same result in a different way.
_DEFINITION_ALIASES = {
    "treaty_panel_checkpoint": "treaty_panel",
    "write_partitioned": "treaty_panel",
    "write_if_absent": "treaty_panel",
    "stream_tariff_panel": "tariff_panel",
    "parquet_checkpoint": "tariff_panel",
    "write_value_dirs": "clean_tariffs",
    "apply_by_key": "harmonize_hs",
    "country_code_dimension": "lower_case_country_codes",
    "derive_columns": "parsed_tariffs",
    "map_columns_by_type": "trimmed_tariff_lines",
}


def build_definition_sql(name: str) -> str:
    """Build a single SQL statement for a definition, with its dependencies as CTEs."""
    name = _DEFINITION_ALIASES.get(name, name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_text(cte_name)})"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def list_definition_names() -> list[str]:
    return sorted(
        [
            *_DEFINITION_ALIASES,
            *(path.stem for path in _PACKAGE_DIR.glob("*/sql/*.sql")),
        ]
    )


def _resolve_dependencies(name: str) -> list[str]:
    dep_lines = [
        line.removeprefix(_DEPENDENCY_PREFIX)
        for line in _text(name).splitlines()
        if line.startswith(_DEPENDENCY_PREFIX)
    ]
    direct_deps = " ".join(dep_lines).replace(",", " ").split()
    return list(
        dict.fromkeys(
            [
                *(
                    cte_name
                    for dep in direct_deps
                    for cte_name in _resolve_dependencies(dep)
                ),
                name,
            ]
        )
    )


def _text(name: str) -> str:
    if name == "default_aliases":
        return DEFAULT_ALIASES_SQL
    for path in _PACKAGE_DIR.glob(f"*/sql/{name}.sql"):
        return path.read_text(encoding="utf-8")
    raise KeyError(f"no SQL definition is named {name}")
