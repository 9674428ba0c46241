"""Helpers for building expressions as Spark SQL strings.

A SQL string reaches the JVM in one Py4J call, whereas the Column API takes a dozen calls per
operator. Values from configuration or data must only be interpolated through ``literal``.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

Value = str | int | float | bool | date | None

# Quotes, backslashes, control characters and ``$``, which starts a variable substitution.
_NEEDS_ESCAPE = re.compile(r"['\\$\x00-\x1f]")


def literal(value: Value) -> str:
    """Format a Python value as a SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return (
            "'"
            + _NEEDS_ESCAPE.sub(lambda match: f"\\u{ord(match[0]):04x}", value)
            + "'"
        )
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, float):
        return f"double('{value}')"
    if isinstance(value, int):
        return str(value)
    raise TypeError(f"{value!r} has no SQL literal")


def format_literals(values: Iterable[Value]) -> str:
    """Format values as a comma-separated list of SQL literals."""
    return ", ".join(map(literal, values))


def is_in(expression: str, values: Iterable[Value]) -> str:
    """Build an ``expression IN (values)`` predicate, or ``false`` if ``values`` is empty."""
    literals = format_literals(values)
    return f"{expression} IN ({literals})" if literals else "false"


def map_values(
    expression: str, mapping: Mapping[Value, Value], default: Value = None
) -> str:
    """Build a SQL lookup of ``expression`` in a small ``mapping``, falling back to ``default``."""
    if not mapping:
        return literal(default)
    entries = format_literals(item for entry in mapping.items() for item in entry)
    return f"coalesce(try_element_at(map({entries}), {expression}), {literal(default)})"


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL strings to Columns for methods that, unlike ``selectExpr``, do not accept SQL."""
    return [F.expr(expression) for expression in expressions]


def create_literal_df(
    spark: SparkSession, columns: Sequence[str], rows: Iterable[Sequence[Value]]
) -> DataFrame:
    """Create a small DataFrame inlined in the query plan, e.g. for a report's required labels."""
    values = ", ".join(f"({format_literals(row)})" for row in rows)
    return spark.sql(
        f"SELECT * FROM VALUES {values} AS t({', '.join(map(quoted, columns))})"
    )
