"""Input table schemas. IDs and codes are strings to preserve leading zeros."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
TEXT = StringType()
TIMESTAMP = TimestampType()


class Table(NamedTuple):
    """An input table: its name in the data folder and its read schema."""

    name: str
    schema: StructType


def text_schema(columns: str, **type_overrides: DataType) -> StructType:
    """Build a schema from whitespace-separated ``columns``, typed as string unless overridden."""
    return StructType(
        [StructField(name, type_overrides.get(name, TEXT)) for name in columns.split()]
    )


ESTABLISHMENTS = Table(
    "estabelecimento",
    text_schema(
        """cnpj cnpj_basico matriz_filial nome_fantasia situacao_cadastral data_situacao_cadastral
        data_inicio_atividades cnae_fiscal cnae_fiscal_secundaria logradouro numero complemento
        bairro cep uf municipio ddd1 telefone1 correio_eletronico"""
    ),
)
COMPANIES = Table(
    "empresas",
    text_schema(
        """cnpj_basico razao_social natureza_juridica qualificacao_responsavel porte_empresa
        capital_social"""
    ),
)
PARTNERS = Table(
    "socios",
    text_schema(
        """cnpj_basico identificador_de_socio nome_socio cnpj_cpf_socio qualificacao_socio
        data_entrada_sociedade"""
    ),
)
REGISTRY_DUMP = Table(
    "cadastro_bruto",
    text_schema(
        """cnpj_basico cnpj_ordem cnpj_dv identificador_matriz_filial razao_social
        natureza_juridica porte_empresa capital_social situacao_cadastral
        motivo_situacao_cadastral nome_cidade_exterior pais data_abertura cnae_fiscal uf municipio
        ddd1 telefone1 ddd2 telefone2 ddd_fax fax situacao_especial data_situacao_especial"""
    ),
)
COMPANY_LINES = Table(
    "empresas_linhas", text_schema("linha_id remessa arquivo linha", linha_id=BIGINT)
)
CHANGES = Table(
    "estabelecimento_mudancas",
    text_schema(
        """mudanca_id cnpj cnpj_basico operacao alterado_em recebido_em matriz_filial
        situacao_cadastral data_inicio_atividades cnae_fiscal uf municipio""",
        mudanca_id=BIGINT,
        alterado_em=TIMESTAMP,
        recebido_em=TIMESTAMP,
    ),
)
JOB_MOVEMENTS = Table(
    "movimentos_emprego",
    text_schema(
        "movimento_id municipio cnae_fiscal movimento data_movimento declarado_em",
        movimento_id=BIGINT,
        municipio=INT,
        movimento=INT,
        data_movimento=DATE,
        declarado_em=TIMESTAMP,
    ),
)
CONTACTS = Table(
    "prospeccoes",
    text_schema(
        """contato_id cnpj_basico contatado_em registrado_em canal convertido ticket_mensal
        meses_contrato""",
        contato_id=BIGINT,
        contatado_em=TIMESTAMP,
        registrado_em=TIMESTAMP,
        convertido=BOOLEAN,
        ticket_mensal=DecimalType(12, 2),
        meses_contrato=INT,
    ),
)
MUNICIPALITIES = Table(
    "municipios_dim", text_schema("rf municipio_nome ibge uf cep_inicio cep_fim")
)
EXPECTED_VOLUMES = Table(
    "volumes_esperados",
    text_schema("municipio_nome minimo maximo fonte", minimo=BIGINT, maximo=BIGINT),
)
OFFICIAL_COUNTS = Table(
    "setores_oficiais",
    text_schema("ibge municipio_nome secao_cnae secao_nome n_empresas ano_referencia"),
)

INPUT_TABLES = (
    ESTABLISHMENTS,
    COMPANIES,
    PARTNERS,
    REGISTRY_DUMP,
    COMPANY_LINES,
    CHANGES,
    JOB_MOVEMENTS,
    CONTACTS,
    MUNICIPALITIES,
    EXPECTED_VOLUMES,
    OFFICIAL_COUNTS,
)
