"""Reference SQL for validating query results with DuckDB.

Each file in ``sql/`` is named after the result it defines. It reads the input tables through views of the same
name and can reference another file's result as ``$name``. The SQL favours readability over performance.
"""

from __future__ import annotations

import re
from importlib import resources

_SQL_DIR = resources.files(__package__) / "sql"


def list_specification_names() -> list[str]:
    """Return the sorted names of the available SQL specifications."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in _SQL_DIR.iterdir()
        if file.name.endswith(".sql")
    )


def _read_sql(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def _resolve_dependencies(sql: str) -> list[str]:
    """Return the transitive dependencies of ``sql`` in dependency order. The list may contain duplicates."""
    return [
        name
        for ref in re.findall(r"\$([a-z_]+)", sql)
        for name in (*_resolve_dependencies(_read_sql(ref)), ref)
    ]


def expand_with_ctes(sql: str) -> str:
    """Build an executable query by expanding the ``$name`` references in ``sql`` into CTEs."""
    ctes = [
        *(
            f"{name} AS (\n{_read_sql(name)})"
            for name in dict.fromkeys(_resolve_dependencies(sql))
        ),
        f"result AS (\n{sql})",
    ]
    return re.sub(
        r"\$(?=[a-z_])", "", "WITH " + ",\n".join(ctes) + "\nSELECT * FROM result"
    )


def load_specification(name: str) -> str:
    """Load the named specification as an executable SQL query."""
    return expand_with_ctes(_read_sql(name))
