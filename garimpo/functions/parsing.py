"""Parse the registry's string columns into IDs, dates and numbers.

Values have passed through databases and spreadsheets, so they may have padding, missing leading
zeros or a trailing ``.0``. Each parser validates the format before casting, because Spark's casts
alone would accept ``nan``, ``5d`` or a five-digit year.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from garimpo.functions.sql import literal, quoted

ASCII_SPACE = literal(" \t\n\v\f\r")

_DECIMAL_PATTERN = r"\A\s*[+-]?(\d++([.,]\d*+)?|[.,]\d++)([eE][+-]?\d++)?\s*\z"


def padded_id(column: str, width: int) -> Column:
    """Strip an ID's decimal suffix and zero-pad it to ``width``. Longer IDs are not truncated."""
    digits = f"substring_index({quoted(column)}, '.', 1)"
    return F.expr(f"lpad({digits}, greatest({width}, length({digits})), '0')")


def parse_compact_date(column: str) -> Column:
    """Parse an eight-digit ``yyyyMMdd`` date in year 1 or later, or return null if invalid."""
    text = quoted(column)
    iso_date = f"concat_ws('-', substr({text}, 1, 4), substr({text}, 5, 2), substr({text}, 7, 2))"
    return F.expr(
        rf"IF({text} RLIKE r'\A(?!0000)\d{{8}}\z', try_cast({iso_date} AS DATE), NULL)"
    )


def money(column: str) -> Column:
    """Parse an amount with a decimal comma or dot, rounding half to even at two decimal places.

    Null, invalid and non-finite values become 0.
    """
    text = quoted(column)
    amount = f"bround(try_cast(replace({text}, ',', '.') AS DOUBLE), 2)"
    # Modulo infinity leaves finite amounts unchanged and turns an overflow into NaN.
    return F.expr(
        f"IF({text} RLIKE r'{_DECIMAL_PATTERN}', nanvl({amount} % double('inf'), 0D), 0D)"
    )


def whole_number(column: str, *, signed: bool = False) -> Column:
    """Parse 1 to 18 digits, with an optional trailing dot and zeros, as bigint; null if invalid."""
    return F.expr(_parse_integer(column, signed))


def numeric_code(column: str) -> Column:
    """Normalize a code to an integer string so ``05``, ``5``, ``5.0`` match; empty if invalid."""
    return F.expr(f"coalesce(string({_parse_integer(column, signed=False)}), '')")


def normalize_code(column: str) -> Column:
    """Strip surrounding whitespace and leading zeros from a string or integer code."""
    return F.expr(
        f"trim(LEADING '0' FROM btrim(string({quoted(column)}), {ASCII_SPACE}))"
    )


def _parse_integer(column: str, signed: bool) -> str:
    text = quoted(column)
    sign = "[+-]?" if signed else ""
    pattern = rf"\A\s*{sign}\d{{1,18}}(\.0*)?\s*\z"
    return (
        f"IF({text} RLIKE r'{pattern}', bigint(substring_index({text}, '.', 1)), NULL)"
    )
