"""Reference SQL for the named queries, run with DuckDB over the standard tables.

Each query's SQL is in the ``.sql`` file of the same name in its package. It is written for clarity
rather than scale, which makes it an independent check of the Spark jobs. A directive such as
``-- uses: sensors.timed_readings`` includes another file as a CTE named after that file.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from importlib.resources import files
from importlib.resources.abc import Traversable


def get_equivalent_sql(query: Callable) -> str | None:
    """Return a query's self-contained SQL statement, or None if it has no SQL equivalent."""
    root_package, *module_path = query.__module__.split(".")
    name = f"{module_path[0]}.{query.__name__}" if root_package == "feedloom" else None
    return _build_statement(name) if name and _get_sql_file(name).is_file() else None


def _get_sql_file(name: str) -> Traversable:
    package, stem = name.split(".")
    return files(f"feedloom.{package}") / f"{stem}.sql"


def _build_statement(name: str) -> str:
    sql = _get_sql_file(name).read_text(encoding="utf-8")
    deps = [
        dep
        for line in re.findall(r"^-- uses: (.+)$", sql, re.M)
        for dep in line.split(", ")
    ]
    ctes = ",\n".join(
        f"{dep.split('.')[1]} AS (\n{_build_statement(dep)})" for dep in deps
    )
    return f"WITH {ctes}\nFROM (\n{sql})\n" if deps else sql
