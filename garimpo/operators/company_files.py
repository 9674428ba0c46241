"""Parse the lines of the registry's monthly company files.

Each line has six double-quoted, semicolon-delimited fields, with inner quotes escaped by doubling.
Spark's CSV parser would silently repair a stray quote or a missing field, so lines are validated
against a strict regex instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from garimpo.sources.schemas import COMPANIES

FIELDS = COMPANIES.schema.names
# The columns that identify a line's source.
LINEAGE_COLUMNS = ["linha_id", "remessa", "arquivo"]

ACCEPTED = "ok"
REJECTION_REASONS = ("blank", "malformed", "bad_key")

# Possessive quantifiers never backtrack, so a line of any length is matched in one pass.
_FIELD_TEXT_PATTERN = '[^"]*+(?:""[^"]*+)*+'
_OTHER_FIELDS_PATTERN = f';"{_FIELD_TEXT_PATTERN}"' * (len(FIELDS) - 1)
_IS_WELL_FORMED = (
    rf"""linha RLIKE r'\A"{_FIELD_TEXT_PATTERN}"{_OTHER_FIELDS_PATTERN}\z'"""
)
_IS_ACCEPTED = rf"""linha RLIKE r'\A"\d{{8}}"{_OTHER_FIELDS_PATTERN}\z'"""


def parse_accepted_records(lines: DataFrame) -> DataFrame:
    """Parse well-formed lines with an eight-digit CNPJ root into company and lineage columns.

    Values are not trimmed or cleaned; only an empty field becomes null.
    """
    field_exprs = (
        f"""nullif(replace(fields[{i}], '""', '"'), '') AS {name}"""
        for i, name in enumerate(FIELDS)
    )
    return (
        lines.where(_IS_ACCEPTED)
        .selectExpr(
            *LINEAGE_COLUMNS,
            f"""regexp_extract_all(linha, '"({_FIELD_TEXT_PATTERN})"', 1) AS fields""",
        )
        .selectExpr(*field_exprs, *LINEAGE_COLUMNS)
    )


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the invalid lines with their lineage columns, raw text and rejection ``reason``."""
    reason = f"""CASE WHEN linha IS NULL OR linha = '' THEN 'blank'
                      WHEN {_IS_WELL_FORMED} THEN 'bad_key'
                      ELSE 'malformed' END AS reason"""
    return lines.where(f"({_IS_ACCEPTED}) IS NOT TRUE").selectExpr(
        *LINEAGE_COLUMNS, "linha", reason
    )
