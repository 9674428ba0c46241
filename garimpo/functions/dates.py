"""Date helpers. Days start at midnight UTC, regardless of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from garimpo.functions.sql import literal, quoted

DAYS_PER_YEAR = 365
SECONDS_PER_DAY = 86_400


def utc_date(column: str) -> Column:
    """Return the UTC date of a timestamp."""
    epoch_days = f"floor(unix_seconds({quoted(column)}) / {SECONDS_PER_DAY})"
    return F.expr(f"date_from_unix_date(int({epoch_days}))")


def utc_midnight_literal(day: date) -> str:
    """Return a SQL timestamp literal for midnight UTC at the start of ``day``."""
    return f"TIMESTAMP '{day.isoformat()} 00:00:00Z'"


def years_since(column: str, as_of: date | str) -> Column:
    """Return the age in 365-day years at ``as_of``, which is a fixed date or a column name."""
    end_date = quoted(as_of) if isinstance(as_of, str) else literal(as_of)
    return F.expr(f"datediff({end_date}, {quoted(column)}) / {DAYS_PER_YEAR}")


def month_starts(start_date: date, n_months: int) -> list[date]:
    """Return the first day of ``n_months`` consecutive months, from the month of ``start_date``."""
    months = range(start_date.month - 1, start_date.month - 1 + n_months)
    return [date(start_date.year + month // 12, month % 12 + 1, 1) for month in months]
