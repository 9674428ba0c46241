"""Extract the two partner types that link companies: individuals and corporate shareholders."""

from __future__ import annotations

from pyspark.sql import DataFrame

IS_COMPANY_PARTNER = "identificador_de_socio = '1'"
IS_PERSON_PARTNER = "identificador_de_socio = '2'"


def persons(partners: DataFrame) -> DataFrame:
    """Return ``cnpj_basico``, ``masked_number`` and ``name`` for identifiable individual partners.

    Masked numbers are not unique, so a person is identified by the composite key (number, name).
    """
    is_identifiable = (
        f"{IS_PERSON_PARTNER} AND cnpj_cpf_socio <> '' AND trim(nome_socio) <> ''"
    )
    return partners.where(is_identifiable).selectExpr(
        "cnpj_basico",
        "cnpj_cpf_socio AS masked_number",
        "upper(trim(nome_socio)) AS name",
    )


def get_corporate_shareholdings(partners: DataFrame) -> DataFrame:
    """Return ``cnpj_basico`` and ``owner`` for rows where the shareholder is another company."""
    return (
        partners.where(
            rf"{IS_COMPANY_PARTNER} AND cnpj_cpf_socio RLIKE r'\A\d{{14}}\z'"
        )
        .selectExpr("cnpj_basico", "substr(cnpj_cpf_socio, 1, 8) AS owner")
        .where("owner <> cnpj_basico")
    )
