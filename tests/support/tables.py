"""Builders for small input tables. All companies, people and places are fictional."""

from __future__ import annotations

from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from garimpo.sources.schemas import INPUT_TABLES

SCHEMAS = {table.name: table.schema for table in INPUT_TABLES}

REGION = [
    {"rf": "0101", "municipio_nome": "ALTO", "ibge": "7000001", "uf": "XA"},
    {"rf": "0202", "municipio_nome": "BAIXO", "ibge": "7000002", "uf": "XA"},
]


def write_tables(data_dir: Path, **tables: list[dict]) -> Path:
    """Write every input table, empty unless rows are given. The region defaults to ``REGION``."""
    tables = {"municipios_dim": REGION, **tables}
    for table_name in SCHEMAS:
        append_file(data_dir, table_name, tables.get(table_name, []))
    return data_dir


def append_file(data_dir: Path, table_name: str, rows: list[dict]) -> None:
    """Append a Parquet part file to a table. Columns missing from a row are null."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table_name]))
    file_name = f"part-{len(list(table_dir.iterdir())):05d}.parquet"
    # Write to a hidden file first, because a stream may be watching the directory.
    pq.write_table(arrow_table, table_dir / f".{file_name}")
    (table_dir / f".{file_name}").rename(table_dir / file_name)


def root(number: int) -> str:
    return f"{number:08d}"


def cnpj(number: int, branch: int = 1) -> str:
    return f"{root(number)}{branch:04d}00"


def instant(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def office(number: int, branch: int = 1, **values) -> dict:
    """Build a row for a long-established, active retail head office in the region (score 75)."""
    return {
        "cnpj": cnpj(number, branch),
        "cnpj_basico": root(number),
        "matriz_filial": "1",
        "situacao_cadastral": "02",
        "data_inicio_atividades": "20100101",
        "cnae_fiscal": "4711301",
        "uf": "XA",
        "municipio": "0101",
    } | values


def company(number: int, **values) -> dict:
    """Build a row for a Low Ticket limited company."""
    return {
        "cnpj_basico": root(number),
        "razao_social": f"EMPRESA {number}",
        "natureza_juridica": "2062",
        "qualificacao_responsavel": "49",
        "porte_empresa": "01",
        "capital_social": "1000,00",
    } | values


def person_partner(
    number: int, name: str | None = "ANA ZIR", masked_cpf: str | None = "***111111**"
) -> dict:
    return {
        "cnpj_basico": root(number),
        "identificador_de_socio": "2",
        "nome_socio": name,
        "cnpj_cpf_socio": masked_cpf,
    }


def company_partner(owner: int, owned: int) -> dict:
    return {
        "cnpj_basico": root(owned),
        "identificador_de_socio": "1",
        "cnpj_cpf_socio": cnpj(owner),
    }


def change(
    change_id: int, number: int, changed_at: str | None, operation: str = "U", **values
) -> dict:
    return (
        office(number)
        | {
            "mudanca_id": change_id,
            "operacao": operation,
            "alterado_em": instant(changed_at) if changed_at else None,
            "recebido_em": instant("2026-11-30"),
        }
        | values
    )


def contact(
    contact_id: int | None, number: int, contacted_at: str | None, **values
) -> dict:
    return {
        "contato_id": contact_id,
        "cnpj_basico": root(number),
        "contatado_em": instant(contacted_at) if contacted_at else None,
        "registrado_em": instant("2026-11-30"),
    } | values


def line(line_id: int, release: str, record: dict) -> dict:
    fields = ('"' + (value or "").replace('"', '""') + '"' for value in record.values())
    return {
        "linha_id": line_id,
        "remessa": release,
        "arquivo": "a.csv",
        "linha": ";".join(fields),
    }
