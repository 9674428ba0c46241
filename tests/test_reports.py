"""Test every report against hand-calculated results for a single synthetic registry.

company  municipality  sector        segment  score  notes
1        ALTO          retail        High     85     High by size; has two branches
2        ALTO          retail        High     100    High by capital exactly at the threshold
3        ALTO          retail        Low      75     duplicate row; a second head office elsewhere
4        BAIXO         farming       Low      50     retail is a secondary activity
5        another ALTO  retail        Low      55     becomes two years old before the next refresh
6        BAIXO         construction  High     85     High by size and capital; owned by 9
7        ALTO          retail                        excluded legal form, padded with whitespace
8        ALTO          retail                        closed exactly two years after opening
9        out of region retail                        shares a partner with 2
"""

from __future__ import annotations

from decimal import Decimal

import pytest

from garimpo.catalog import JOBS
from tests.support.compare import assert_same_rows
from tests.support.parallel import JobResults
from tests.support.tables import (
    REGION,
    change,
    cnpj,
    company,
    company_partner,
    instant,
    office,
    person_partner,
    root,
    write_tables,
)

HIGH, LOW = "High Ticket", "Low Ticket"
RETAIL = "4711301"
BUILDING = "4120400"
FARMING = "0111301"


def rows(columns: str, *values: tuple, **common_fields) -> list[dict]:
    return [dict(zip(columns.split(), row)) | common_fields for row in values]


DUPLICATE_OFFICE = office(
    3,
    bairro="Vila  Nova",
    correio_eletronico="a@b@c",
    data_inicio_atividades="20110101",
)
TABLES = {
    "municipios_dim": REGION
    + rows("rf municipio_nome", ("0303", "ALTO"), ("0404", "VAZIO")),
    "estabelecimento": [
        office(1, bairro=" centro ", correio_eletronico="a@x.example"),
        *[office(1, 2, matriz_filial="2", municipio="0202")] * 2,
        office(1, 3, matriz_filial="2", municipio="0909", uf="XB"),
        office(
            2,
            bairro="CENTRO",
            correio_eletronico=" Conta@x.example",
            ddd1="13",
            telefone1="555",
        ),
        *[DUPLICATE_OFFICE] * 2,
        office(3, 2, municipio="0909"),
        office(
            4,
            municipio="0202",
            bairro=" ",
            cnae_fiscal=FARMING,
            data_inicio_atividades="20130101",
        )
        | {"cnae_fiscal_secundaria": f"{RETAIL}, {BUILDING},{RETAIL},{FARMING},471"},
        office(5, municipio="0303", data_inicio_atividades="20241115"),
        office(6, municipio="0202", cnae_fiscal=BUILDING),
        office(7),
        office(8, situacao_cadastral="08", data_situacao_cadastral="20120101")
        | {"correio_eletronico": "conta@x.example", "ddd1": "13", "telefone1": "555.0"},
        office(9, municipio="0909"),
        office(10, 2, matriz_filial="2", cnae_fiscal=None),
    ],
    "empresas": [
        company(1, porte_empresa="05"),
        company(2, porte_empresa="03", capital_social="500000,00"),
        company(3, capital_social="499999,99"),
        company(4, porte_empresa=None),
        company(6, porte_empresa="5.0", capital_social="900000,00"),
        company(7, natureza_juridica=" 3999 "),
        *map(company, (5, 8, 9, 11, 11)),
    ],
    "socios": [
        person_partner(2),
        person_partner(2, "RUI KEL"),
        person_partner(9),
        company_partner(9, 6),
        person_partner(12),
    ],
    "estabelecimento_mudancas": [
        change(1, 1, "2026-07-01", situacao_cadastral="08"),
        change(2, 2, "2026-07-01"),
        change(3, 3, "2026-07-01", municipio="0202"),
        change(4, 4, "2026-07-01", municipio="0202"),
    ],
    "cadastro_bruto": rows(
        "cnpj_basico cnpj_ordem situacao_cadastral municipio natureza_juridica",
        ("1", "1.0", "ativa", " 101 "),
        (root(2), "1", "02", "0202"),
        (root(2), "1", "08", "202.0"),
        (root(8), "1", "02", "0303"),
        (root(99), "1", None, None),
        (None, "1", "02", "0101"),
        (None, "2", "02", "0909", "3999"),
        cnpj_dv="0",
    ),
    "movimentos_emprego": rows(
        "movimento_id municipio cnae_fiscal movimento",
        *[
            (1, 101, RETAIL, 1),
            (1, 101, RETAIL, 1),
            (2, 303, RETAIL, 1),
            (3, 101, RETAIL, -1),
        ],
        *[(4, 202, BUILDING, 1), (5, 202, BUILDING, -1)],
        *[(6, 909, RETAIL, 1), (7, 101, None, 1), (8, 101, RETAIL, 0)],
        declarado_em=instant("2026-01-01"),
    ),
    "prospeccoes": rows(
        "contato_id cnpj_basico convertido ticket_mensal meses_contrato",
        *[(1, root(1), True, Decimal(100), 10)] * 2,
        (2, root(1), True, Decimal(200), 20),
        (3, root(2), True, Decimal(500), 0),
        (4, root(3), False),
        (5, root(6), None),
        (6, root(9), True, Decimal(50), 5),
        registrado_em=instant("2026-07-01"),
    ),
    "setores_oficiais": rows(
        "ibge secao_cnae n_empresas ano_referencia secao_nome",
        ("7000001", "G", "8.0", "2025"),
        ("7000001", "G", "2", "2025"),
        ("7000001", "G", "99", "2024"),
        ("7000001", None, "99", "2025", "Total"),
        ("7000002", "F", "X", "2025"),
        ("7000009", "G", "5", "2025"),
    ),
}

EXPECTED_ROWS = {
    "extraction_funnel": [
        (1, "registry", 15, 10, 0),
        (2, "region", 12, 9, 1),
        (3, "active", 11, 8, 1),
        (4, "head_office", 8, 7, 1),
        (5, "extracted", 8, 7, 0),
        (6, "cleaned", 7, 6, 1),
        (7, "qualified", 5, 4, 2),
        (8, "leads", 4, 4, 0),
    ],
    "cleaning_audit": [("extract", 8, 1, 0, 7, 3, 4, 0), ("dump", 7, 1, 1, 5, 0, 3, 2)],
    "sector_enrichment": [
        (RETAIL, "G", "Comércio", 12),
        (BUILDING, "F", "Construção", 1),
        (FARMING, "A", "Outros", 1),
        ("", None, "Outros", 1),
    ],
    "companies_by_municipality": [("ALTO", 6, 5, 1), ("BAIXO", 2, 2, 2)],
    "segment_summary": [
        ("ALTO", HIGH, 2, 1, 1, 0, 1),
        ("ALTO", LOW, 3, 0, 0, 0, 2),
        ("BAIXO", HIGH, 1, 1, 1, 1, 3),
        ("BAIXO", LOW, 1, 0, 0, 0, 4),
    ],
    "score_label_distribution": [
        ("Hot Lead", 4, 81, 100, 3, True),
        ("Quente", 3, 61, 80, 2, True),
        ("Morno", 2, 31, 60, 2, False),
        ("Frio", 1, 0, 30, 0, False),
    ],
    "executive_totals": [(HIGH, 3, 3, 144_000, 144_000), (LOW, 4, 0, 14_400, 0)],
    "openings_by_year": [
        (2010, 3, None),
        (2011, 2, -1 / 3),
        (2013, 1, None),
        (2024, 1, None),
    ],
    "companies_by_size": [
        ("ALTO", "micro", 3, 0.6),
        ("ALTO", "pequeno", 1, 0.2),
        ("ALTO", "médio/grande", 1, 0.2),
        ("BAIXO", "médio/grande", 1, 0.5),
        ("BAIXO", "desconhecido", 1, 0.5),
    ],
    "employment_balance": [
        ("ALTO", "G", "Comércio", 2, 1, 1, True),
        ("BAIXO", "F", "Construção", 1, 1, 0, False),
    ],
    "leads_in_growing_sectors": [
        (root(1), "ALTO", "G", 85, 48_000, 1, 1 / 3),
        (root(2), "ALTO", "G", 100, 48_000, 1, 1 / 3),
        (root(3), "ALTO", "G", 75, 3_600, 1, 1 / 3),
    ],
    "segment_share_by_municipality": [
        ("0101", "ALTO", 4, 2, 50.0, "above"),
        ("0202", "BAIXO", 2, 1, 50.0, "above"),
        ("0303", "ALTO", 1, 0, 0.0, "below"),
        ("0404", "VAZIO", 0, 0, None, "missing"),
    ],
    "registry_integrity_audit": [
        (root(1), "repeated_establishment", 1),
        (root(3), "repeated_establishment", 1),
        (root(3), "several_head_offices", 2),
        (root(10), "no_company", 1),
        (root(10), "no_head_office", 1),
        (root(11), "no_establishment", 1),
        (root(11), "repeated_company", 1),
        (root(12), "orphan_partners", 1),
    ],
    "official_count_reconciliation": [
        ("7000001", "G", 8, 4, -4, 0.5),
        ("7000002", "F", 0, 1, 1, None),
        ("7000009", "G", 5, 0, -5, 0.0),
    ],
    "municipality_code_crosswalk": [
        ("1", "1.0", " 101 ", "ALTO", 7000001),
        (root(2), "1", "0202", "BAIXO", 7000002),
        (root(2), "1", "202.0", "OUTROS", None),
        (root(8), "1", "0303", "ALTO", None),
        (root(99), "1", None, "OUTROS", None),
        (None, "1", "0101", "ALTO", 7000001),
        (None, "2", "0909", "OUTROS", None),
    ],
    "dump_registry_reconciliation": [
        (cnpj(1), 1, True, True, "agree"),
        (cnpj(2), 2, True, True, "dump_conflict"),
        (cnpj(8), 1, True, False, "status_differs"),
        (cnpj(99), 1, False, None, "not_in_registry"),
    ],
    "expansion_candidates": [("0909", 1, 0, 3_600, 1)],
    "tam_by_sector": [
        ("Comércio", 5, 2, 106_800, 96_000, 106_800 / 158_400, 1),
        ("Construção", 1, 1, 48_000, 48_000, 48_000 / 158_400, 2),
        ("Outros", 1, 0, 3_600, 0, 3_600 / 158_400, 3),
    ],
    "neighbourhood_hotspots": [
        ("0101", "ALTO", "CENTRO", 2, 2, 96_000, 1),
        ("0101", "ALTO", "VILA NOVA", 1, 0, 3_600, 2),
    ],
    "sector_specialisation": [
        ("ALTO", "Comércio", 6, 1.0, 0.75, 4 / 3),
        ("BAIXO", "Agricultura e Pecuária", 1, 0.5, 0.125, 4.0),
        ("BAIXO", "Construção", 1, 0.5, 0.125, 4.0),
    ],
    "cohort_survival": [
        *[
            (2010, 1, 7, 7, 1.0),
            (2010, 2, 7, 7, 1.0),
            (2010, 5, 7, 6, 6 / 7),
            (2024, 1, 1, 1, 1.0),
        ],
        *((year, horizon, 1, 1, 1.0) for year in (2011, 2013) for horizon in (1, 2, 5)),
    ],
    "secondary_activity_leads": [(root(4), "BAIXO", LOW, 50, 75, 2, BUILDING)],
    "branch_footprint": [
        (root(1), "EMPRESA 1", 2, 1, 2, 2, True),
        (root(10), None, 1, 1, 1, 1, False),
    ],
    "lead_contact_quality": [
        (root(1), "a@x.example", None, 1, 0, True),
        (root(2), "conta@x.example", "13-555", 2, 2, False),
        (root(3), None, None, 0, 0, False),
        (root(6), None, None, 0, 0, False),
    ],
    "ltv_from_contracts": [
        (HIGH, 2, 150.0, 15.0, 2250.0, 3, 6750.0),
        (LOW, 0, None, None, None, 4, None),
    ],
    "score_conversion_lift": [
        (100, 1, 1, 1, 1.0, 1.5, 0.5),
        (85, 2, 1, 1, 1.0, 1.5, 1.0),
        (75, 1, 1, 0, 0.0, 0.0, 1.0),
        (55, 1, 0, 0, None, None, 1.0),
        (50, 1, 0, 0, None, None, 1.0),
    ],
    "group_market_value": [(root(2), 3, 2, 2, 2, 96_000, root(2))],
    "lead_changes": [
        (root(1), "left", 85, None, "ALTO", None, -48_000),
        (root(3), "changed", 75, 75, "ALTO", "BAIXO", 0),
        (root(4), "entered", None, 75, None, "BAIXO", 3_600),
        (root(5), "entered", None, 75, None, "ALTO", 3_600),
    ],
    "refresh_restart": [
        *[
            (1, "extract", "done", 8),
            (1, "sectors", "done", 3),
            (1, "prepare", "done", 7),
        ],
        *[(1, "score", "failed", None), (1, "validate", "not_run", None)],
        *[
            (2, "extract", "skipped", 8),
            (2, "sectors", "skipped", 3),
            (2, "prepare", "skipped", 7),
        ],
        *[(2, "score", "done", 4), (2, "validate", "done", 4)],
    ],
}

# Large reports are checked against an expected subset of their rows.
EXPECTED_ROW_SUBSETS = {
    "registry_column_profile": [
        ("estabelecimento", "bairro", 15, 10, 1, 4, 1, 10),
        ("estabelecimento", "nome_fantasia", 15, 15, 0, 0, None, None),
        ("empresas", "porte_empresa", 11, 1, 0, 4, 2, 3),
    ],
    "score_dashboard_cube": [
        (None, None, None, None, 7, 6, 75.0, 158_400),
        ("ALTO", LOW, None, None, 3, 2, 205 / 3, 10_800),
        (None, None, None, "81-90", 2, 2, 85.0, 96_000),
        ("BAIXO", LOW, "Outros", "41-50", 1, 1, 50.0, 3_600),
    ],
    "score_cut_sensitivity": [
        (0, 6, 3, 154_800, 0),
        (55, 5, 3, 151_200, 1),
        (56, 4, 3, 147_600, 0),
        (85, 3, 3, 144_000, 2),
        (100, 1, 1, 48_000, 1),
    ],
}


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory):
    data_dir = write_tables(tmp_path_factory.mktemp("by-hand"), **TABLES)
    results = JobResults(
        spark,
        [(name, data_dir) for name in reversed(EXPECTED_ROW_SUBSETS | EXPECTED_ROWS)],
    )
    return lambda name: results[name, data_dir].collect()


@pytest.mark.parametrize("name", EXPECTED_ROWS)
def test_report_matches_expected_rows(report, name):
    assert_same_rows(report(name), EXPECTED_ROWS[name])


@pytest.mark.parametrize("name", EXPECTED_ROW_SUBSETS)
def test_large_report_contains_expected_rows(report, name):
    assert set(EXPECTED_ROW_SUBSETS[name]) <= set(report(name))


def test_segment_share_bounds_are_inclusive(spark, tmp_path):
    write_tables(
        tmp_path,
        estabelecimento=[
            office(n, municipio="0101" if n < 4 else "0202") for n in range(54)
        ],
        empresas=[
            company(n, porte_empresa="05" if n in (0, 4) else "01") for n in range(54)
        ],
    )
    shares_df = JOBS["segment_share_by_municipality"](spark, tmp_path).select(
        "share_pct", "status"
    )
    assert sorted(shares_df.collect()) == [(2.0, "ok"), (25.0, "ok")]
