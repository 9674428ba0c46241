"""Normalization of names and contact details."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from garimpo.functions.sql import quoted

# Accented uppercase letters used in Portuguese and their ASCII equivalents for matching.
_ACCENTED = "ÁÀÂÃÉÊÍÓÔÕÚÜÇ"
_UNACCENTED = "AAAAEEIOOOUUC"


def normalize_name(column: str) -> Column:
    """Uppercase and trim a name, and collapse repeated spaces. Accents are preserved."""
    return F.expr(f"regexp_replace(upper(trim({quoted(column)})), '  +', ' ')")


def normalize_person_name(column: str) -> Column:
    """Convert a person's name to uppercase words without accents or punctuation; null if empty."""
    unaccented = f"translate(upper({quoted(column)}), '{_ACCENTED}', '{_UNACCENTED}')"
    return F.expr(
        rf"nullif(trim(regexp_replace({unaccented}, r'[^\pL\pN]+', ' ')), '')"
    )


def normalize_email(column: str) -> Column:
    """Trim and lowercase an email; null unless it has exactly one ``@`` with text on both sides."""
    trimmed = f"trim({quoted(column)})"
    return F.expr(rf"IF({trimmed} RLIKE r'\A[^@]++@[^@]++\z', lower({trimmed}), NULL)")


def normalize_phone(area_column: str, number_column: str) -> Column:
    """Join a numeric area code and phone number with a hyphen; null unless both are positive."""
    area = quoted(area_column)
    number = quoted(number_column)
    return F.expr(
        f"IF({area} > 0 AND {number} > 0, concat({area}, '-', {number}), NULL)"
    )
