"""Deduplicate sales contacts and derive each company's conversion outcome."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def get_contact_outcomes(contacts: DataFrame) -> DataFrame:
    """Return one row per company with a known outcome; ``won`` is true if any contact converted."""
    return (
        contacts.where("cnpj_basico IS NOT NULL AND convertido IS NOT NULL")
        .groupBy("cnpj_basico")
        .agg(F.expr("bool_or(convertido) AS won"))
    )


def get_converted_companies(contacts: DataFrame) -> DataFrame:
    """Return the distinct CNPJ roots of the companies that have converted."""
    return (
        contacts.where("convertido AND cnpj_basico IS NOT NULL")
        .select("cnpj_basico")
        .distinct()
    )


def deduplicate_contacts(contacts: DataFrame, *columns: str) -> DataFrame:
    """Select the contact id, CNPJ root and ``columns``, dropping duplicates from redelivery."""
    return contacts.select("contato_id", "cnpj_basico", *columns).distinct()
