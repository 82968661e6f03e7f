"""Reference DuckDB SQL for queries, used to cross-check results against a second engine."""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_sql(name: str) -> bool:
    return name in _SQL_FILES


def get_equivalent_sql(name: str) -> str:
    """Return the statement in `<name>.sql`, ready to run against the input tables.

    A `-- uses: a, b` line in a file includes `a.sql` and `b.sql` as CTEs.
    """
    *dependencies, _ = _resolve_dependencies(name)
    if not dependencies:
        return _read_sql(name)
    ctes = ",\n".join(
        f"{dep} AS MATERIALIZED (\n{_read_sql(dep)})" for dep in dependencies
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{_read_sql(name)})"


def _read_sql(name: str) -> str:
    return _SQL_FILES[name].read_text(encoding="utf-8")


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = [
        dep
        for line in re.findall(r"^-- uses: (.*)$", _read_sql(name), re.MULTILINE)
        for dep in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            [
                *(
                    transitive_dep
                    for dep in direct_deps
                    for transitive_dep in _resolve_dependencies(dep)
                ),
                name,
            ]
        )
    )
