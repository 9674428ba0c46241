"""Clean, parse and segment company rows. Every step is a projection or a filter: nothing shuffles.

Two input schemas are supported and detected from their columns. The extract has the full id in
``cnpj``; the raw dump splits it into three columns, names its date and activity columns differently
and has no municipality names. A rule is skipped if its input column is absent.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from garimpo.functions import parsing
from garimpo.functions.dates import years_since
from garimpo.functions.scoring import segment
from garimpo.functions.sectors import section_letter, sector_name
from garimpo.functions.sql import is_in, quoted
from garimpo.rules import Rules

UNKNOWN_MUNICIPALITY = "Desconhecido"

# Columns of the raw dump that no job reads.
UNUSED_DUMP_COLUMNS = (
    "identificador_matriz_filial",
    "motivo_situacao_cadastral",
    "nome_cidade_exterior",
    "pais",
    "ddd2",
    "telefone2",
    "ddd_fax",
    "fax",
    "situacao_especial",
    "data_situacao_especial",
)

# The parts of an establishment's id and their widths: root, branch number, check digits.
ID_PARTS = {"cnpj_basico": 8, "cnpj_ordem": 4, "cnpj_dv": 2}
ID_WIDTH = sum(ID_PARTS.values())

_PARSERS = {
    "capital_social": parsing.money,
    "natureza_juridica": parsing.numeric_code,
    "porte_empresa": parsing.numeric_code,
    "ddd1": parsing.whole_number,
    "telefone1": parsing.whole_number,
}
_SEGMENT_INPUTS = ("situacao_cadastral", "natureza_juridica", "porte_empresa")


def prepare(df: DataFrame, rules: Rules, as_of_column: str | None = None) -> DataFrame:
    """Filter out ineligible rows, then parse the columns and add segment and sector.

    Company age is computed as of ``rules.as_of``, or per row from ``as_of_column`` if given.
    """
    df = normalize_column_names(df).drop(*UNUSED_DUMP_COLUMNS)
    return classify(df.where(is_eligible(df, rules)), rules, as_of_column)


def classify(df: DataFrame, rules: Rules, as_of_column: str | None = None) -> DataFrame:
    """Parse and enrich rows like ``prepare``, but keep ineligible rows for audits."""
    return with_sector(
        _with_segment(_parse_columns(df, as_of_column or rules.as_of), rules), rules
    )


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Lowercase the column names and strip surrounding whitespace."""
    names = [name.strip().lower() for name in df.columns]
    return df if names == df.columns else df.toDF(*names)


def has_excluded_form(df: DataFrame, rules: Rules) -> str:
    """Build a SQL predicate for rows whose trimmed legal form is excluded. Nulls yield false."""
    if "natureza_juridica" not in df.columns:
        return "false"
    legal_form = f"btrim(natureza_juridica, {parsing.ASCII_SPACE})"
    return f"coalesce({is_in(legal_form, rules.excluded_forms)}, false)"


def is_eligible(df: DataFrame, rules: Rules) -> str:
    """Build a SQL predicate for rows with a non-null company key and no excluded legal form."""
    has_key = "cnpj_basico IS NOT NULL" if "cnpj_basico" in df.columns else "true"
    return f"({has_key} AND NOT {has_excluded_form(df, rules)})"


def with_sector(df: DataFrame, rules: Rules) -> DataFrame:
    """Add ``secao_cnae`` and ``setor_nome`` from the main activity code column, if present."""
    cnae_columns = [
        name for name in df.columns if name in ("cnae_fiscal", "cnae_fiscal_principal")
    ]
    if not cnae_columns:
        return df
    return df.withColumn("secao_cnae", section_letter(cnae_columns[0])).withColumn(
        "setor_nome", sector_name("secao_cnae", rules.sections_of_interest)
    )


def clean_counts(counts: DataFrame) -> DataFrame:
    """Drop a sector table's ``Total`` rows and parse its counts, filling suppressed ones with 0."""
    counts = normalize_column_names(counts)
    if "secao_nome" in counts.columns:
        counts = counts.where("secao_nome IS DISTINCT FROM 'Total'")
    if "n_empresas" in counts.columns:
        counts = counts.withColumn(
            "n_empresas", parsing.whole_number("n_empresas", signed=True)
        )
        counts = counts.fillna({"n_empresas": 0})
    return counts


def _parse_columns(df: DataFrame, as_of: date | str) -> DataFrame:
    columns = df.columns
    start_column = next(
        (name for name in columns if "data_inicio" in name or "abertura" in name), None
    )
    df = _cast_to_string(df, {*_PARSERS, *ID_PARTS, "cnpj", start_column})

    parsed: dict[str, Column] = {
        name: _PARSERS[name](name) for name in _PARSERS if name in columns
    }
    if "cnpj" in columns:
        df = df.withColumnRenamed("cnpj", "cnpj_completo")
        parsed["cnpj_completo"] = parsing.padded_id("cnpj_completo", ID_WIDTH)
    elif all(part in columns for part in ID_PARTS):
        parsed["cnpj_completo"] = F.concat(
            *map(parsing.padded_id, ID_PARTS, ID_PARTS.values())
        )
    if "qtd_socios" in columns:
        parsed["qtd_socios"] = F.expr("try_cast(qtd_socios AS BIGINT)")
    if start_column:
        parsed[start_column] = parsing.parse_compact_date(start_column)

    derived = {
        "anos_operacao": (
            years_since(start_column, as_of) if start_column else F.expr("double(NULL)")
        )
    }
    defaults = {"capital_social": 0.0, "municipio_nome": UNKNOWN_MUNICIPALITY}
    derived |= {
        name: F.lit(value) for name, value in defaults.items() if name not in columns
    }
    return df.withColumns(parsed).withColumns(derived)


def _cast_to_string(df: DataFrame, columns: set[str | None]) -> DataFrame:
    """Cast columns with spreadsheet-inferred types back to the strings that the parsers expect."""
    casts = {}
    for name, dtype in df.dtypes:
        if name not in columns or dtype == "string":
            continue
        if dtype.startswith(("date", "timestamp")):
            casts[name] = F.date_format(quoted(name), "yyyyMMdd")
        elif dtype in ("float", "double"):
            # Cast to decimal first to avoid scientific notation for large doubles.
            casts[name] = F.expr(f"string(try_cast({quoted(name)} AS DECIMAL(38, 6)))")
        else:
            casts[name] = F.expr(f"string({quoted(name)})")
    return df.withColumns(casts) if casts else df


def _with_segment(df: DataFrame, rules: Rules) -> DataFrame:
    missing_columns = [name for name in _SEGMENT_INPUTS if name not in df.columns]
    padded_df = df.selectExpr(
        "*", *(f"string(NULL) AS {name}" for name in missing_columns)
    )
    return padded_df.withColumn("segmento", segment(rules)).drop(*missing_columns)
