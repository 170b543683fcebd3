"""Independent reference implementations of the queries, in plain DuckDB SQL over a data directory's tables.

Each file is named after its result. A ``-- uses: a, b`` line declares the other files that it reads as tables.
Nondeterministic columns, such as generated ids and load timestamps, are omitted.
"""

import re
from importlib.resources import files


def build_statement(name: str) -> str:
    """Build a single statement from a SQL file, inlining its dependencies as common table expressions."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _collect_sql_dependencies(name, {}).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _collect_sql_dependencies(name: str, sql_by_name: dict[str, str]) -> dict[str, str]:
    sql = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    for dependencies in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for dependency in dependencies.split(", "):
            _collect_sql_dependencies(dependency, sql_by_name)
    sql_by_name.setdefault(name, sql)
    return sql_by_name
