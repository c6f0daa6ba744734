"""Reference SQL for each query, written in the DuckDB dialect and used by the tests to compute expected results.

Each query is defined in ``sql/<query>.sql`` and reads the input tables by name; shared steps are in ``sql/shared``. The
SQL favours readability over scalability. Two comment directives link the files:

- ``-- uses: a, b`` makes those results available as CTEs.
- ``-- include: a x=y`` inlines the text of that file, with ``$x`` replaced by ``y``.
"""

import re
from pathlib import Path
from string import Template

_SQL_FOLDER = Path(__file__).parent / "sql"
_USES_DIRECTIVE = re.compile(r"-- uses: (.*)")
_INCLUDE_DIRECTIVE = re.compile(r"-- include: (\w+) (.*)")


def defined_names() -> list[str]:
    """Return the sorted names of the queries that have a SQL definition."""
    return sorted(path.stem for path in _SQL_FOLDER.glob("*.sql"))


def _load_sql(name: str, arguments: str = "") -> str:
    (path,) = _SQL_FOLDER.rglob(f"{name}.sql")
    sql = Template(path.read_text()).safe_substitute(
        dict(argument.split("=") for argument in arguments.split())
    )
    return _INCLUDE_DIRECTIVE.sub(lambda match: _load_sql(*match.groups()), sql)


def _resolve_dependencies(name: str, sql_by_name: dict[str, str]) -> dict[str, str]:
    if name not in sql_by_name:
        sql = _load_sql(name)
        for dependency in (
            ", ".join(_USES_DIRECTIVE.findall(sql)).replace(",", " ").split()
        ):
            _resolve_dependencies(dependency, sql_by_name)
        sql_by_name[name] = sql
    return sql_by_name


def build_query_sql(name: str) -> str:
    """Build a self-contained SQL statement for the named query, with its dependencies as CTEs."""
    ctes = (
        f"{cte_name} AS MATERIALIZED (\n{sql})"
        for cte_name, sql in _resolve_dependencies(name, {}).items()
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
