"""ML jobs: accuracy on held-out data, no label leakage, and robustness to edge-case input."""

from __future__ import annotations

import math
from collections import Counter
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from garimpo.errors import MissingInputError
from garimpo.models import sales
from tests.support.awkward import generate_edge_case_tables
from tests.support.compare import (
    assert_same_rows,
    compute_profile_coordinates,
    query_duckdb,
    run_reference_query,
)
from tests.support.parallel import JobResults
from tests.support.tables import company, instant, office, root, write_tables

# Key columns and prediction column of each model's output.
PREDICTIONS = {
    "conversion_model": (["contato_id"], "probability"),
    "contract_value_model": (["cnpj_basico"], "predicted_ticket"),
    "closure_risk_model": (["cnpj"], "risk"),
    "size_class_model": (["cnpj_basico"], "predicted"),
    "sector_from_name": (["cnpj"], "predicted"),
    "openings_forecast": (["uf", "month_start"], "forecast"),
}
MODELS = [*PREDICTIONS, "company_clusters"]
TRAINING_END = instant("2026-10-01")


@pytest.fixture(scope="module")
def learned(spark, large_registry, small_registry) -> JobResults:
    cases = [(name, large_registry) for name in MODELS if name != "conversion_model"]
    return JobResults(spark, [*cases, ("company_clusters", small_registry)])


def frame(df) -> pd.DataFrame:
    return pd.DataFrame(df.collect(), columns=df.columns)


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    concordant_pairs = scores.rank()[labels].sum() - positives * (positives + 1) / 2
    return concordant_pairs / (positives * negatives)


def load_known_contacts(data_dir, condition: str) -> pd.DataFrame:
    sql = f"""SELECT DISTINCT * FROM prospeccoes SEMI JOIN empresas USING (cnpj_basico)
              WHERE contatado_em IS NOT NULL AND {condition}"""
    return pd.DataFrame(query_duckdb(data_dir, sql))


@pytest.mark.parametrize(
    "tables", ["small_registry", "awkward_registry", "empty_registry"]
)
def test_fitted_weights_minimise_regularised_loss(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    labels_sql = (
        "SELECT cnpj_basico, bool_or(convertido) AS won FROM prospeccoes GROUP BY 1"
    )
    converted = {
        row["cnpj_basico"]: row["won"] for row in query_duckdb(data_dir, labels_sql)
    }
    companies = run_reference_query(data_dir, "best_rows")
    rows = [row for row in companies if converted.get(row["cnpj_basico"]) is not None]
    labels = np.array([converted[row["cnpj_basico"]] for row in rows], dtype=float)
    criteria = {
        "active": [True for row in rows],
        "sector": [row["setor_nome"] != "Outros" for row in rows],
        "age": [(row["anos_operacao"] or 0) >= 2 for row in rows],
        "partners": [row["qtd_socios"] >= 2 for row in rows],
        "high_ticket": [row["segmento"] == "High Ticket" for row in rows],
    }

    actual = (
        frame(sales.fit_score_weights(spark, data_dir))
        .set_index("criterion")
        .loc[list(criteria)]
    )

    features = np.array(list(criteria.values()), dtype=float)
    weights = actual.coefficient.to_numpy()
    gradient = features @ (1 / (1 + np.exp(-weights @ features)) - labels) + weights
    assert np.abs(gradient).max() < 1e-5
    assert list(actual.examples) == list(features.sum(axis=1))
    assert list(actual.points) == [30, 25, 20, 15, 10]


def test_conversion_model_auc_and_saved_model_consistency(
    spark, large_registry, tmp_path
):
    examples = load_known_contacts(large_registry, "convertido IS NOT NULL")
    held_out = examples[examples.contatado_em >= TRAINING_END]

    actual = frame(sales.conversion_model(spark, large_registry, tmp_path))

    assert sorted(actual.contato_id) == sorted(held_out.contato_id)
    assert area_under_roc(actual.convertido, actual.probability) >= 0.72
    assert actual.probability.mean() == pytest.approx(
        actual.convertido.mean(), abs=0.03
    )

    reloaded_scores = dict(
        sales.conversion_chances(spark, large_registry, tmp_path).collect()
    )
    calls = actual[
        actual.contato_id.isin(held_out.contato_id[held_out.canal == "telefone"])
    ]
    assert list(calls.cnpj_basico.map(reloaded_scores)) == pytest.approx(
        list(calls.probability)
    )


def test_scoring_without_saved_model_raises(spark, empty_registry, tmp_path):
    with pytest.raises(MissingInputError):
        sales.conversion_chances(spark, empty_registry, tmp_path)


def test_contract_value_model_beats_constant_baseline(learned, large_registry):
    contracts = load_known_contacts(large_registry, "convertido AND ticket_mensal > 0")
    contracts["log_fee"] = np.log(contracts.ticket_mensal.astype(float))
    baseline = contracts.log_fee[contracts.contatado_em < TRAINING_END].mean()

    actual = frame(learned["contract_value_model", large_registry])

    assert len(actual) == len(run_reference_query(large_registry, "qualified_leads"))
    held_out = contracts[contracts.contatado_em >= TRAINING_END].merge(actual)
    error = np.linalg.norm(np.log(held_out.predicted_ticket) - held_out.log_fee)
    assert error <= 0.75 * np.linalg.norm(baseline - held_out.log_fee)


def test_closure_risk_model_auc_and_calibration(learned, large_registry):
    held_out = frame(learned["closure_risk_model", large_registry]).query("held_out")

    assert area_under_roc(held_out.closed, held_out.risk) >= 0.64
    assert held_out.risk.mean() == pytest.approx(held_out.closed.mean(), abs=0.02)


def test_size_class_model_beats_majority_class_baseline(learned, large_registry):
    actual = frame(learned["size_class_model", large_registry])
    held_out = actual[actual.held_out & actual.declared.notna()]

    baseline_accuracy = held_out.declared.value_counts(normalize=True).max()
    assert (held_out.predicted == held_out.declared).mean() >= baseline_accuracy + 0.02


def test_sector_model_predicts_cnae_section_from_name(learned, large_registry):
    actual = frame(learned["sector_from_name", large_registry])
    held_out = actual[actual.held_out & actual.secao_cnae.notna()]

    assert (held_out.predicted == held_out.secao_cnae).mean() >= 0.7


def test_sector_model_uses_low_frequency_words(spark, tmp_path):
    samples = [("PADARIA", "1091101")] * 20 + [("OBRAS", "4120400")] * 20
    samples += [("FRETES", "4930202")] * 10
    write_tables(
        tmp_path,
        estabelecimento=[
            office(i, cnae_fiscal=code) for i, (_, code) in enumerate(samples)
        ],
        empresas=[
            company(i, razao_social=f"{word} LTDA")
            for i, (word, _) in enumerate(samples)
        ],
    )
    actual = JobResults(spark, [("sector_from_name", tmp_path)])[
        "sector_from_name", tmp_path
    ].collect()
    assert len(actual) == len(samples) and all(
        row.predicted == row.secao_cnae for row in actual
    )


@pytest.mark.usefixtures("learned")
def test_user_model_works_after_ml_jobs_run(spark):
    df = spark.range(4).select(
        array_to_vector(F.array("id")).alias("features"), F.expr("id % 2 AS label")
    )
    assert len(LogisticRegression(maxIter=1).fit(df).transform(df).collect()) == 4


@pytest.mark.parametrize("tables", ["small_registry", "large_registry"])
def test_eight_clusters_explain_most_variance(learned, request, tables):
    actual = frame(learned["company_clusters", request.getfixturevalue(tables)])

    points = actual[["capital_log", "age_log", "partners_log"]]
    residuals = points - points.groupby(actual.cluster_id).transform("mean")
    assert set(actual.cluster_id) == set(range(8))
    assert (
        np.square(residuals).sum().sum()
        <= 0.3 * np.square(points - points.mean()).sum().sum()
    )


def test_openings_forecast_error_is_within_fifteen_percent(learned, large_registry):
    months = run_reference_query(large_registry, "monthly_openings_closures")
    openings = Counter(
        {(row["uf"], row["month_start"]): row["openings"] for row in months}
    )

    result = frame(learned["openings_forecast", large_registry])

    assert len(result) == 12 * len({state for state, _ in openings})
    assert list(result.actual) == [
        openings[row.uf, row.month_start] for row in result.itertuples()
    ]
    assert (result.forecast - result.actual).abs().sum() <= 0.15 * result.actual.sum()


@pytest.fixture(scope="module")
def other_answers(tmp_path_factory):
    """Write a copy of the edge-case registry for each model, with its held-out labels changed."""

    def is_after_cutoff(row):
        return row["contatado_em"] and row["contatado_em"] >= TRAINING_END

    def is_held_out(row):
        return row["cnpj_basico"][-1] in "01"

    label_edits = {
        "conversion_model": (
            "prospeccoes",
            lambda row: is_after_cutoff(row) and row["convertido"] is not None,
            {"convertido": True},
        ),
        "contract_value_model": (
            "prospeccoes",
            is_after_cutoff,
            {"ticket_mensal": Decimal(7)},
        ),
        "closure_risk_model": (
            "estabelecimento",
            lambda row: is_held_out(row) and row["situacao_cadastral"] == "02",
            {"situacao_cadastral": "08", "data_situacao_cadastral": "20250101"},
        ),
        "size_class_model": ("empresas", is_held_out, {"porte_empresa": "03"}),
        "sector_from_name": (
            "estabelecimento",
            is_held_out,
            {"cnae_fiscal": "9900800"},
        ),
        "openings_forecast": (
            "estabelecimento",
            lambda row: row["data_inicio_atividades"] in ("20250601", "20290101"),
            {"data_inicio_atividades": "20251111"},
        ),
    }
    data_dirs = {}
    for name, (table, predicate, overrides) in label_edits.items():
        tables = generate_edge_case_tables(seed=1)
        tables[table] = [
            row | overrides if predicate(row) else row for row in tables[table]
        ]
        data_dirs[name] = write_tables(tmp_path_factory.mktemp(name), **tables)
    return data_dirs


@pytest.fixture(scope="module")
def on_odd_input(spark, awkward_registry, other_answers, empty_registry) -> JobResults:
    cases = [(name, awkward_registry) for name in MODELS] + list(other_answers.items())
    return JobResults(spark, cases + [(name, empty_registry) for name in MODELS])


@pytest.mark.parametrize("name", PREDICTIONS)
def test_edge_case_rows_get_predictions_without_label_leakage(
    on_odd_input, awkward_registry, other_answers, name
):
    keys, prediction_col = PREDICTIONS[name]

    original, relabelled = (
        frame(on_odd_input[name, data_dir]).set_index(keys)[prediction_col]
        for data_dir in (awkward_registry, other_answers[name])
    )

    assert len(original) and original.index.is_unique and original.notna().all()
    assert_same_rows(relabelled.items(), original.items(), tolerance=1e-4)


def test_edge_case_leads_get_expected_features_and_consistent_clusters(
    on_odd_input, awkward_registry
):
    actual = on_odd_input["company_clusters", awkward_registry].collect()

    leads = run_reference_query(awkward_registry, "qualified_leads")
    expected = [
        (lead["cnpj_basico"], *compute_profile_coordinates(lead)) for lead in leads
    ]
    assert_same_rows([row[:4] for row in actual], expected)
    assert len({row[1:] for row in actual}) == len({row[1:4] for row in actual})


@pytest.mark.parametrize("name", MODELS)
def test_models_handle_empty_input(on_odd_input, empty_registry, name):
    assert on_odd_input[name, empty_registry].collect() == []


def test_models_handle_single_training_example(spark, tmp_path):
    contract = {
        "registrado_em": TRAINING_END,
        "convertido": True,
        "ticket_mensal": Decimal(50),
    }
    before_cutoff = instant("2026-07-01")
    write_tables(
        tmp_path,
        estabelecimento=[office(1), office(2)],
        empresas=[company(1, razao_social=None), company(2, porte_empresa="03")],
        prospeccoes=[
            contract
            | {"contato_id": 1, "cnpj_basico": root(1), "contatado_em": TRAINING_END},
            contract
            | {"contato_id": 2, "cnpj_basico": root(2), "contatado_em": before_cutoff},
        ],
    )
    results = JobResults(spark, [(name, tmp_path) for name in MODELS])

    def get_predictions(name: str) -> set:
        return {row[-1] for row in results[name, tmp_path].collect()}

    assert all(
        0 <= probability <= 1 for probability in get_predictions("conversion_model")
    )
    assert all(0 <= risk <= 1 for risk in get_predictions("closure_risk_model"))
    assert all(math.isclose(fee, 50) for fee in get_predictions("contract_value_model"))
    assert get_predictions("size_class_model") == {"3"}
    assert get_predictions("sector_from_name") == {"G"}
    assert get_predictions("company_clusters") == {0}
