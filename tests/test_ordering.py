"""Sliced windows match standard window functions regardless of partition boundaries."""

from __future__ import annotations

import random
from collections import Counter
from statistics import mean

import pytest

from garimpo.functions.sql import create_literal_df
from garimpo.operators.ordering import KeyedWindow, has_hot_key, number_rows
from garimpo.plans.sales.outreach import campaign_sample
from tests.support.compare import assert_same_rows, settings, run_reference_query
from tests.support.tables import company, office, write_tables


@pytest.fixture
def events(spark):
    """Yield skewed events where one hot key has about half the rows and spans many partitions."""
    rng = random.Random(0)
    keys = ["hot"] * 5 + ["a", "b", "z", "", None]
    rows = [(rng.choice(keys), i, rng.choice([1, 2, None])) for i in range(200)]
    partition_settings = {
        "spark.sql.shuffle.partitions": "20",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, partition_settings):
        yield create_literal_df(spark, ["key", "at", "value"], rows)


@pytest.mark.parametrize("kept", ["true", "at NOT BETWEEN 40 AND 150"])
def test_lag_lead_and_running_count_cross_partition_boundaries(events, kept):
    keyed_window = (
        KeyedWindow.of(events, ["key"], ["at"])
        .where(kept)
        .with_previous("value", "before")
        .with_next("value", "after")
        .with_running_count("value = 1", "ones")
    )
    window = "OVER (PARTITION BY key ORDER BY at)"
    expected_df = events.where(kept).selectExpr(
        "*",
        f"lag(value) {window}",
        f"lead(value) {window}",
        f"count_if(value = 1) {window}",
    )

    assert (
        keyed_window.frame.where("key = 'hot'").select("_slice").distinct().count() > 3
    )
    assert_same_rows(keyed_window.rows().collect(), expected_df.collect())


def test_rows_are_numbered_without_gaps(events):
    numbered = number_rows(events, ["-at"]).select("at", "posicao").collect()
    assert_same_rows(numbered, [(i, 200 - i) for i in range(200)])


def test_detects_hot_keys(events):
    assert has_hot_key(events, "key", max_rows=50)
    assert not has_hot_key(events, "key", max_rows=150)


@pytest.mark.parametrize("registry", ["large_registry", "awkward_registry"])
def test_control_group_is_ten_percent_of_each_stratum(spark, request, registry):
    data_dir = request.getfixturevalue(registry)
    leads = run_reference_query(data_dir, "qualified_leads")

    sample = campaign_sample(spark, data_dir).collect()

    assert sorted(row.cnpj_basico for row in sample) == sorted(
        row["cnpj_basico"] for row in leads
    )
    strata = Counter((lead["municipio"], lead["segmento"]) for lead in leads)
    control = Counter(
        (row.municipio, row.segmento) for row in sample if row.arm == "control"
    )
    assert control == Counter({stratum: size // 10 for stratum, size in strata.items()})


def test_sampling_is_uniform_and_depends_only_on_seed(spark, tmp_path):
    def sample_control_group(company_ids, seed: int) -> set[int]:
        data_dir = write_tables(
            tmp_path / f"{company_ids[0]}-{seed}",
            estabelecimento=[office(company_id) for company_id in company_ids],
            empresas=[company(company_id) for company_id in company_ids],
        )
        control_df = campaign_sample(spark, data_dir, seed=seed).where(
            "arm = 'control'"
        )
        return {int(row.cnpj_basico) for row in control_df.collect()}

    company_ids = range(3_000)
    control_ids = sample_control_group(company_ids, seed=1)

    assert mean(control_ids) == pytest.approx(mean(company_ids), rel=0.1)
    assert sample_control_group(company_ids[::-1], seed=1) == control_ids
    assert (
        len(sample_control_group(company_ids, seed=2) & control_ids)
        < len(control_ids) / 4
    )
