"""Reference SQL queries that the tests use to verify the output of the Spark jobs.

Each query is a ``.sql`` file next to its job, in the DuckDB dialect, that refers to the input
tables by name. The queries favor readability over scalability. ``{{name}}`` includes the query
from another such file.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")
_COMMENT_LINE_PATTERN = re.compile(r"^--.*\n", re.MULTILINE)


def exists(name: str) -> bool:
    """Return whether a reference query with this name exists."""
    return name in _find_sql_files()


def sql(name: str) -> str:
    """Return the named query with all includes recursively expanded as subqueries."""
    query = _COMMENT_LINE_PATTERN.sub(
        "", _find_sql_files()[name].read_text(encoding="utf-8")
    )
    return _INCLUDE_PATTERN.sub(lambda match: f"({sql(match[1])})", query).strip()


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}
