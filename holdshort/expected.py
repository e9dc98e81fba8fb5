"""DuckDB reference SQL that independently computes the expected result of each query.

Each statement is stored in `<package>/sql/<name>.sql`, next to the code it checks, and reads the
source tables as views. A statement may also reference another statement by name.
"""

import functools
import re
from importlib.resources import files

_TABLE_NAME = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def expected_sql(name: str) -> str:
    """Return the named statement as runnable SQL, including its dependencies."""
    return with_dependencies(statements()[name])


def with_dependencies(sql: str) -> str:
    """Prepend all the named statements that `sql` depends on as CTEs."""
    ctes = ",\n".join(
        f"{name} AS (\n{statements()[name]})" for name in _resolve_dependencies(sql)
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql


@functools.cache
def statements() -> dict[str, str]:
    """Load the SQL text of every statement, keyed by name."""
    sql_dirs = (package / "sql" for package in files("holdshort").iterdir())
    return {
        path.name.removesuffix(".sql"): path.read_text(encoding="utf-8")
        for sql_dir in sql_dirs
        if sql_dir.is_dir()
        for path in sql_dir.iterdir()
    }


def _resolve_dependencies(sql: str) -> list[str]:
    direct_deps = [name for name in _TABLE_NAME.findall(sql) if name in statements()]
    ordered_deps = (
        dep
        for name in direct_deps
        for dep in (*_resolve_dependencies(statements()[name]), name)
    )
    return list(dict.fromkeys(ordered_deps))
