"""Extract prospects from the registry: active head offices joined to their company attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from garimpo.functions.sql import is_in
from garimpo.operators.keyed import join_aggregate
from garimpo.operators.salting import Salt
from garimpo.rules import Rules

# SQL predicates on raw registry codes. Exact string comparisons allow predicate pushdown.
IS_ACTIVE = "situacao_cadastral = '02'"
IS_CLOSED = "situacao_cadastral = '08'"
IS_HEAD_OFFICE = "matriz_filial = '1'"
IS_BRANCH = "matriz_filial = '2'"
IS_ACTIVE_HEAD_OFFICE = f"{IS_ACTIVE} AND {IS_HEAD_OFFICE}"

# The columns of the extract, in output order.
EXTRACT_COLUMNS = """
    cnpj_basico cnpj cnae_fiscal_principal cnae_fiscal_secundaria situacao_cadastral
    data_inicio_atividade municipio uf bairro cep logradouro numero complemento correio_eletronico
    ddd1 telefone1 razao_social natureza_juridica qualificacao_responsavel porte_empresa
    capital_social qtd_socios municipio_nome""".split()

_EXTRACT_RENAMES = {
    "cnae_fiscal": "cnae_fiscal_principal",
    "data_inicio_atividades": "data_inicio_atividade",
}

UNSALTED = Salt("cnpj_basico")


def extract(
    establishments: DataFrame,
    companies: DataFrame,
    partners: DataFrame,
    rules: Rules,
    salt: Salt = UNSALTED,
) -> DataFrame:
    """Join active head offices to eligible companies and add partner counts.

    This is an inner join: duplicates on either side fan out, and unmatched offices are dropped.
    """
    head_offices = join_head_offices(
        establishments, filter_eligible_companies(companies, rules), salt
    )
    prospects = with_partner_counts(head_offices, partners, salt)
    return prospects.selectExpr(
        *(name for name in EXTRACT_COLUMNS if name in prospects.columns)
    )


def filter_eligible_companies(companies: DataFrame, rules: Rules) -> DataFrame:
    """Return the companies whose legal form is neither null nor excluded."""
    is_excluded = is_in("natureza_juridica", rules.excluded_forms)
    return companies.where(f"natureza_juridica IS NOT NULL AND NOT {is_excluded}")


def join_head_offices(
    establishments: DataFrame, companies: DataFrame, salt: Salt = UNSALTED
) -> DataFrame:
    """Join active head offices to ``companies``, renaming columns to match the extract schema."""
    head_offices = establishments.where(IS_ACTIVE_HEAD_OFFICE).withColumnsRenamed(
        _EXTRACT_RENAMES
    )
    return salt.left(head_offices).join(salt.right(companies), salt.on)


def with_partner_counts(
    df: DataFrame, partners: DataFrame, salt: Salt = UNSALTED
) -> DataFrame:
    """Add ``qtd_socios``: the company's partner row count, including duplicates, or 0 if none."""
    counts = partners.groupBy("cnpj_basico").agg(F.expr("count(*) AS qtd_socios"))
    return join_aggregate(df, salt.summary(counts), salt.on).fillna({"qtd_socios": 0})


def build_company_profiles(
    companies: DataFrame, partners: DataFrame, rules: Rules
) -> DataFrame:
    """Build deduplicated scoring inputs for eligible companies, with the row count in ``copies``.

    Jobs that score changes incrementally store this once, instead of aggregating the nationwide
    partners table for every batch.
    """
    distinct_companies = (
        filter_eligible_companies(companies, rules)
        .groupBy("cnpj_basico", "natureza_juridica", "porte_empresa", "capital_social")
        .agg(F.expr("count(*) AS copies"))
    )
    return with_partner_counts(distinct_companies, partners)
