"""Reference SQL definitions of the analyses, which the tests run on DuckDB and compare with the Spark results.

Each package stores its definitions in ``sql/<name>.sql``. A file declares its dependencies in a line
like ``-- uses: derive_measures, scope=weekly_scope``, where the ``alias=name`` form includes a
definition under an alias.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def find_sql_files(*extra_roots: Path) -> dict[str, Path]:
    """Return the SQL files of this library and of the packages under ``extra_roots``, keyed by name."""
    roots = [Path(__file__).parent, *extra_roots]
    return {
        path.stem: path for root in roots for path in sorted(root.glob("*/sql/*.sql"))
    }


def build_statement(name: str, sql_files: Mapping[str, Path] | None = None) -> str:
    """Build a self-contained query for a definition, with its dependencies included as CTEs."""
    sql_files = sql_files or find_sql_files()
    ctes: dict[str, str] = {}

    def add_cte(alias: str, definition: str) -> None:
        sql = sql_files[definition].read_text(encoding="utf-8")
        for dependency in (
            entry for line in _USES_PATTERN.findall(sql) for entry in line.split(", ")
        ):
            dep_alias, _, dep_definition = dependency.partition("=")
            if dep_alias not in ctes:
                add_cte(dep_alias, dep_definition or dep_alias)
        ctes[alias] = sql

    add_cte(name, name)
    return (
        "WITH "
        + ",\n".join(f"{alias} AS (\n{sql})" for alias, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
