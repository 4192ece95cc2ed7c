"""Reference SQL definitions of the queries, used to validate their results with DuckDB.

Definitions are stored in each package's `sql` directory and favour clarity over performance. A
`-- uses: a, b as c` line declares dependencies, which are included as common table expressions.
"""

import re
from importlib.resources import files


def build_definition_sql(name: str) -> str:
    """Build a self-contained SQL statement that computes `name` from a snapshot's tables."""
    ctes: dict[str, str] = {}
    statement = _resolve_dependencies(name, ctes)
    if not ctes:
        return statement
    cte_sql = ",\n".join(
        f"{alias} AS MATERIALIZED (\n{sql})" for alias, sql in ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM (\n{statement})"


def has_definition(name: str) -> bool:
    """Return whether `name` has an exact reference SQL definition."""
    return bool(_find_definition_files(name))


def _find_definition_files(name: str) -> list:
    candidates = (
        package / "sql" / f"{name}.sql" for package in files("courtlake").iterdir()
    )
    return [path for path in candidates if path.is_file()]


def _resolve_dependencies(name: str, ctes: dict[str, str]) -> str:
    """Return the SQL for `name`, after recursively adding its dependencies to `ctes`."""
    (path,) = _find_definition_files(name)
    sql = path.read_text(encoding="utf-8")
    for directive in re.findall(r"^-- uses: (.*)$", sql, re.MULTILINE):
        for dependency, alias in re.findall(r"(\w+)(?: as (\w+))?", directive):
            if (alias or dependency) not in ctes:
                ctes[alias or dependency] = _resolve_dependencies(dependency, ctes)
    return sql
