"""Tests for the registry-to-leads pipeline, on datasets small enough to verify by hand."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

import pyarrow.parquet as pq
import pytest

from garimpo.errors import ConfigurationError, MissingInputError
from garimpo.functions.sql import create_literal_df
from garimpo.operators import checks, cleaning, sizing
from garimpo.plans.funnel import Funnel
from garimpo.plans.market.scenarios import capital_threshold_scenarios
from garimpo.rules import DEFAULT_RULES, Rules, ScoreWeights
from garimpo.sources.schemas import ESTABLISHMENTS
from tests.support.compare import assert_matches_reference, assert_same_rows
from tests.support.tables import (
    REGION,
    cnpj,
    company,
    append_file,
    office,
    person_partner,
    root,
    write_tables,
)


def test_extraction_keeps_active_regional_head_offices_of_eligible_companies(
    spark, tmp_path
):
    offices = [office(1), office(1), office(2, situacao_cadastral="2")]
    offices += [office(3, matriz_filial="2"), office(4, municipio="101")]
    offices += [office(5), office(6), office(7), office(8)]
    companies = [company(number) for number in (1, 1, 2, 3, 4, 8)]
    companies += [
        company(5, natureza_juridica="3999"),
        company(6, natureza_juridica=None),
    ]
    write_tables(
        tmp_path,
        estabelecimento=offices,
        empresas=companies,
        socios=[person_partner(1)] * 2,
    )

    actual_df = Funnel(spark, tmp_path).extracted.select(
        "cnpj_basico", "qtd_socios", "municipio_nome"
    )

    assert_same_rows(
        actual_df.collect(), [(root(1), 2, "ALTO")] * 4 + [(root(8), 0, "ALTO")]
    )


@pytest.mark.parametrize(
    ("stored", "large"), [("int32", True), ("int64", True), ("int16", False)]
)
def test_extraction_accepts_integer_municipality_codes(
    spark, tmp_path, monkeypatch, stored, large
):
    if large:
        monkeypatch.setattr("garimpo.plans.funnel.LARGE_TABLE_BYTES", 0)
    write_tables(
        tmp_path,
        estabelecimento=[office(1), office(2, municipio="0909")],
        empresas=[company(1), company(2)],
    )
    (file,) = (tmp_path / "estabelecimento.parquet").iterdir()
    table = pq.read_table(file)
    index = table.schema.get_field_index("municipio")
    pq.write_table(
        table.set_column(index, "municipio", table["municipio"].cast(stored)), file
    )

    actual_df = Funnel(spark, tmp_path).extracted.select(
        "cnpj_basico", "municipio", "municipio_nome"
    )

    assert actual_df.collect() == [(root(1), "0101", "ALTO")]


def test_extraction_accepts_establishments_partitioned_by_municipality(spark, tmp_path):
    append_file(tmp_path, "municipios_dim", REGION)
    append_file(tmp_path, "empresas", [company(1), company(2)])
    append_file(tmp_path, "socios", [])
    offices_df = spark.createDataFrame(
        [office(1), office(2, municipio="0909")], ESTABLISHMENTS.schema
    )
    offices_df.write.partitionBy("municipio").parquet(
        str(tmp_path / "estabelecimento.parquet")
    )

    actual_df = Funnel(spark, tmp_path).extracted.select("cnpj_basico", "municipio")

    assert actual_df.collect() == [(root(1), "0101")]


@pytest.mark.parametrize("large", [False, True])
@pytest.mark.parametrize("partitions", [[], ["municipio"]])
def test_integer_codes_match_region_with_or_without_zero_padding(
    spark, tmp_path, monkeypatch, large, partitions
):
    if large:
        monkeypatch.setattr("garimpo.plans.funnel.LARGE_TABLE_BYTES", 0)
    append_file(tmp_path, "municipios_dim", [REGION[0], REGION[1] | {"rf": "202"}])
    append_file(tmp_path, "empresas", list(map(company, range(4))))
    append_file(tmp_path, "socios", [])
    offices = [
        office(i, municipio=code) for i, code in enumerate(["101", "202", "909", None])
    ]
    offices_df = spark.createDataFrame(offices, ESTABLISHMENTS.schema)
    offices_df.withColumn("municipio", offices_df.municipio.cast("int")).write.parquet(
        str(tmp_path / "estabelecimento.parquet"), partitionBy=partitions
    )

    actual_df = Funnel(spark, tmp_path).extracted.select(
        "cnpj_basico", "municipio_nome"
    )

    assert sorted(actual_df.collect()) == [(root(0), "ALTO"), (root(1), "BAIXO")]


def test_extraction_accepts_hand_edited_region_csv(spark, tmp_path):
    append_file(tmp_path, "estabelecimento", [office(1), office(2, municipio="0202")])
    append_file(tmp_path, "empresas", [company(1), company(2)])
    append_file(tmp_path, "socios", [])
    csv_text = (
        "municipio_nome,ibge,rf,uf,cep_inicio,cep_fim\r\nSÃO ZIR,7000002,0202,XA,,\r\n"
    )
    (tmp_path / "municipios_dim.csv").write_bytes(csv_text.encode("utf-8-sig"))

    actual_df = Funnel(spark, tmp_path).extracted.select(
        "cnpj_basico", "municipio_nome"
    )

    assert actual_df.collect() == [(root(2), "SÃO ZIR")]


@pytest.mark.parametrize(
    "exceeded",
    [
        None,
        "garimpo.plans.funnel.MAX_BROADCAST_ROWS",
        "garimpo.operators.region.MAX_REGION_BYTES",
    ],
)
def test_large_input_plans_match_reference_extract(
    spark, awkward_registry, monkeypatch, exceeded
):
    monkeypatch.setattr("garimpo.plans.funnel.LARGE_TABLE_BYTES", 0)
    if exceeded:
        monkeypatch.setattr(exceeded, 0)

    extracted_df = Funnel(spark, awkward_registry).extracted

    assert_matches_reference(extracted_df, awkward_registry, "extract_region")


def test_missing_input_error_includes_table_name(spark, tmp_path):
    append_file(tmp_path, "municipios_dim", [])
    with pytest.raises(MissingInputError, match="estabelecimento"):
        Funnel(spark, tmp_path).extracted.count()


def test_leads_are_deduplicated_to_top_ranked_row_per_company(spark, tmp_path):
    offices = [
        office(1, 1, cnae_fiscal=None, bairro="lower score"),
        office(1, 2, bairro="higher score"),
        office(2, 2, bairro="larger id"),
        office(2, 1, cnpj=cnpj(2) + ".0", bairro="larger spelling"),
        office(2, 1, bairro="smallest spelling"),
        office(3, cnae_fiscal=None, bairro="exactly 60"),
    ]
    companies = [
        company(1),
        company(2, porte_empresa="05"),
        company(3, porte_empresa="05"),
    ]
    write_tables(tmp_path, estabelecimento=offices, empresas=companies)

    actual_df = (
        Funnel(spark, tmp_path)
        .leads("bairro")
        .select("bairro", "score", "ltv_estimado")
    )

    expected = [("higher score", 75, 3600), ("smallest spelling", 85, 48000)]
    assert_same_rows(actual_df.collect(), expected)


def test_all_rules_are_configurable(spark, tmp_path):
    school = office(1, cnae_fiscal="8511200", data_inicio_atividades="20260101")
    association = company(1, natureza_juridica="3999")
    write_tables(tmp_path, estabelecimento=[school], empresas=[association])
    rules = Rules.from_json("""{
        "as_of": "2030-01-01", "excluded_forms": [], "sections_of_interest": ["P"],
        "high_ticket_forms": ["3999"], "high_ticket_capital": 1000, "high_ticket_value": 7,
        "weights": {"active": 1}, "lead_cut": 56
    }""")

    leads_df = Funnel(spark, tmp_path, rules).leads("setor_nome")

    assert rules.weights == ScoreWeights(active=1)
    assert leads_df.select("setor_nome", "score", "ltv_estimado").collect() == [
        ("Educação", 56, 7)
    ]


@pytest.mark.parametrize(
    "text",
    [
        "{",
        "3",
        '{"cut": 1}',
        '{"as_of": "May"}',
        '{"lead_cut": "6"}',
        '{"weights": {"age": 1.5}}',
    ],
)
def test_invalid_rules_raise_configuration_error(text):
    with pytest.raises(ConfigurationError):
        Rules.from_json(text)


def test_scenario_matches_funnel_run_with_same_threshold(spark, awkward_registry):
    funnel = Funnel(
        spark, awkward_registry, replace(DEFAULT_RULES, high_ticket_capital=1_000)
    )
    (scenario,) = capital_threshold_scenarios(
        spark, awkward_registry, thresholds=[1_000]
    ).collect()

    assert (
        scenario.high_ticket == funnel.scored.where("segmento = 'High Ticket'").count()
    )
    assert scenario.leads == funnel.leads().count()


def test_cleaning_normalizes_headers_and_handles_missing_columns(spark):
    headers = [
        " CNPJ_Basico ",
        "cnpj_ordem",
        "CNPJ_DV",
        "Situacao_Cadastral",
        "FAX",
        "obs. livre",
    ]
    raw_df = create_literal_df(
        spark, headers, [["123", "1", "5", "Ativa", "9", "x"], [None] * 6]
    )

    (row,) = cleaning.prepare(raw_df, DEFAULT_RULES).collect()

    assert row.asDict() == {
        "cnpj_basico": "123",
        "cnpj_ordem": "1",
        "cnpj_dv": "5",
        "situacao_cadastral": "Ativa",
        "obs. livre": "x",
        "cnpj_completo": "00000123000105",
        "anos_operacao": None,
        "capital_social": 0.0,
        "municipio_nome": "Desconhecido",
        "segmento": "Low Ticket",
    }


def test_cleaning_accepts_spreadsheet_inferred_types(spark):
    headers = ["cnpj", "capital_social", "porte_empresa", "data_abertura"]
    raw_df = create_literal_df(
        spark, headers, [[1234567000195.0, 2.5e7, 5, date(2024, 6, 1)]]
    )

    row = cleaning.prepare(raw_df, DEFAULT_RULES).first()

    assert row[:5] == ("01234567000195", 2.5e7, "5", date(2024, 6, 1), 2.0)


def test_clean_counts_skips_rules_for_missing_columns(spark):
    counts_df = create_literal_df(spark, [" N_Empresas"], [["7.0"], ["X"]])
    labels_df = create_literal_df(spark, ["SECAO_NOME"], [["Total"], ["total"], [None]])

    assert cleaning.clean_counts(counts_df).collect() == [(7,), (0,)]
    assert cleaning.clean_counts(labels_df).collect() == [("total",), (None,)]


def test_market_sizing_rounds_half_to_even_and_ranks_by_municipality(spark):
    rows = [("B", "Low Ticket", score) for score in (30, 30, 30, 55)]
    rows += [
        ("B", "High Ticket", 85),
        ("A", "Low Ticket", 80),
        (None, "Low Ticket", 90),
    ]
    scored_df = create_literal_df(spark, ["municipio_nome", "segmento", "score"], rows)

    assert_same_rows(
        sizing.compute_market_by_municipality(scored_df, DEFAULT_RULES).collect(),
        [
            ("B", "High Ticket", 1, 85.0, 1, 48000, 48000, 1),
            ("B", "Low Ticket", 4, 36.2, 0, 14400, 0, 2),
            ("A", "Low Ticket", 1, 80.0, 0, 3600, 0, 3),
        ],
    )


@pytest.mark.parametrize(
    ("high", "low", "status"),
    [(1, 49, "ok"), (1, 50, "below"), (1, 3, "ok"), (1, 2, "above"), (0, 0, "missing")],
)
def test_high_ticket_share_check_has_inclusive_bounds(spark, high, low, status):
    segments = [["High Ticket"]] * high + [["Low Ticket"]] * low + [["Inativa"]]
    prepared_df = create_literal_df(spark, ["segmento"], segments).selectExpr(
        "*", "'A' AS municipio_nome"
    )
    volumes_df = create_literal_df(
        spark, ["municipio_nome", "minimo", "maximo"], [("all", 1, 99)]
    )
    results = checks.check_companies(prepared_df, volumes_df, DEFAULT_RULES).collect()
    assert [row.status for row in sorted(results)] == [status, "missing"]


def test_lead_checks_report_out_of_range_scores_and_duplicates(spark):
    rows = [("1", 60), ("1", 70), ("1", 101), (None, 70), (None, 70)]
    leads_df = create_literal_df(spark, ["cnpj_basico", "score"], rows)

    results_df = checks.check_leads(leads_df, DEFAULT_RULES)

    assert results_df.select("check_name", "observed", "status").collect() == [
        ("score_min", 60, "below"),
        ("score_max", 101, "above"),
        ("duplicate_leads", 3, "above"),
    ]
