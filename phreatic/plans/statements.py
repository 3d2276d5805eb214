"""Reference DuckDB queries that define the expected output of jobs.

A job's query is stored in ``<job name>.sql`` next to its module. The queries favour clarity over scalability,
and the tests compare job output against them. A ``-- uses: a, b`` line includes files from ``views`` as CTEs.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_VIEWS_DIR = Path(__file__).with_name("views")


def statement_path(job: Callable) -> Path:
    """Return the path of a job's SQL file, which may not exist."""
    return Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")


def build_statement(job: Callable) -> str:
    """Build a job's SQL as a single query over the input tables, with its views inlined as CTEs."""
    body = statement_path(job).read_text(encoding="utf-8")
    ctes = ",\n".join(
        f"{name} AS (\n{view_sql})"
        for name, view_sql in _resolve_view_dependencies(body).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{body})" if ctes else body


def _resolve_view_dependencies(statement: str) -> dict[str, str]:
    """Return the SQL of a statement's direct and transitive view dependencies, in topological order."""
    views: dict[str, str] = {}
    for line in re.findall(r"^-- uses: (.*)$", statement, re.MULTILINE):
        for name in line.split(", "):
            view_sql = (_VIEWS_DIR / f"{name}.sql").read_text(encoding="utf-8")
            views |= _resolve_view_dependencies(view_sql) | {name: view_sql}
    return views
