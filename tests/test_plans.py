"""Tests for the physical plan properties that determine whether jobs scale."""

from __future__ import annotations

import re
from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from garimpo.catalog import JOBS
from garimpo.operators.keyed import join_aggregate
from garimpo.plans.funnel import Funnel
from garimpo.sources.scratch import materialize
from tests.support.compare import assert_matches_reference, settings
from tests.support.tables import (
    company,
    append_file,
    office,
    person_partner,
    write_tables,
)

# Lower the thresholds so Spark plans a few thousand rows as it would billions.
LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
}


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df: DataFrame) -> str:
        with settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
            df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return explain


def test_extraction_filters_are_pushed_down(
    spark, small_registry, plan_of, monkeypatch
):
    monkeypatch.setattr("garimpo.plans.funnel.LARGE_TABLE_BYTES", 0)
    materialize_spy = Mock(side_effect=materialize)
    monkeypatch.setattr("garimpo.plans.funnel.materialize", materialize_spy)
    with settings(spark, LARGE_TABLE_SETTINGS):
        plan = plan_of(Funnel(spark, small_registry).extracted)
        plan += "".join(
            plan_of(call.args[0]) for call in materialize_spy.call_args_list
        )

    assert len(re.findall("BroadcastHashJoin .* LeftSemi", plan)) == 2
    for pushed_filter in (
        "EqualTo(situacao_cadastral,02)",
        "EqualTo(matriz_filial,1)",
        "In(municipio,",
        "Not(In(natureza_juridica,",
    ):
        assert pushed_filter in plan


def test_job_prunes_unused_tables_and_columns(spark, small_registry, plan_of):
    plan = plan_of(JOBS["top_sectors"](spark, small_registry))

    read_cols = set(
        re.findall(r"(\w+):string", " ".join(re.findall(r"ReadSchema: (\S+)", plan)))
    )
    assert "socios" not in plan
    assert read_cols == {
        *(
            "cnpj_basico",
            "matriz_filial",
            "situacao_cadastral",
            "cnae_fiscal",
            "municipio",
        ),
        *("natureza_juridica", "rf", "municipio_nome"),
    }


@pytest.mark.parametrize(
    "name",
    [
        "national_tam_rollup",
        "postcode_range_check",
        "activity_pairs",
        "monthly_active_snapshots",
    ],
)
def test_jobs_use_equi_joins_and_no_python_udfs(spark, awkward_registry, plan_of, name):
    plan = plan_of(JOBS[name](spark, awkward_registry))
    assert not re.search("Cartesian|NestedLoop|EvalPython", plan)


def test_top_n_limit_is_applied_before_shuffle(spark, small_registry, plan_of):
    plan = plan_of(JOBS["top_hot_leads"](spark, small_registry))
    assert re.search(r"WindowGroupLimit .* 20, Partial", plan)


def test_join_aggregate_uses_skew_join_for_hot_key(spark, plan_of):
    df = spark.range(20_000, numPartitions=8)
    df = df.selectExpr("IF(id % 2 = 0, 0, id) AS key", "hash(id)")
    with settings(spark, LARGE_TABLE_SETTINGS):
        joined = join_aggregate(df, df.groupBy("key").count(), "key")
        assert len(joined.collect()) == 20_000

    assert "skew=true" in plan_of(joined)


def test_both_extraction_joins_split_skewed_partitions(spark, tmp_path, plan_of):
    company_ids = range(1, 200)
    write_tables(
        tmp_path,
        estabelecimento=[office(company_id) for company_id in company_ids],
        empresas=[company(company_id) for company_id in company_ids],
        socios=[person_partner(company_id) for company_id in company_ids],
    )
    for part in range(4):
        branches = range(2 + part, 9_000, 4)
        append_file(
            tmp_path, "estabelecimento", [office(1, branch) for branch in branches]
        )

    with settings(spark, LARGE_TABLE_SETTINGS):
        leads = Funnel(spark, tmp_path).leads()
        assert len(leads.collect()) == len(company_ids)

    assert plan_of(leads).count("skew=true") == 2


def test_salting_distributes_duplicates_on_either_join_side(
    spark, tmp_path, monkeypatch, plan_of
):
    write_tables(
        tmp_path,
        estabelecimento=[office(2)] * 2 + [office(3)],
        empresas=[company(1)] * 2 + [company(3)],
        socios=[person_partner(1), person_partner(2), person_partner(2)],
    )
    for _ in range(30):
        append_file(tmp_path, "estabelecimento", [office(1)] * 100)
        append_file(tmp_path, "empresas", [company(2)] * 100)
    monkeypatch.setattr("garimpo.operators.salting.HOT_ROWS", 500)
    no_aqe_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.files.maxPartitionBytes": "1m",
    }

    with settings(spark, LARGE_TABLE_SETTINGS | no_aqe_conf):
        extracted = Funnel(spark, tmp_path).extracted
        rows_per_partition = extracted.groupBy(F.spark_partition_id()).count()
        assert max(row["count"] for row in rows_per_partition.collect()) < 2_000
        assert "razao_social" not in plan_of(rows_per_partition)
        assert_matches_reference(extracted, tmp_path, "extract_region")


def test_salting_preserves_results(spark, awkward_registry, monkeypatch):
    monkeypatch.setattr("garimpo.operators.salting.HOT_ROWS", 3)
    with settings(spark, LARGE_TABLE_SETTINGS):
        leads = JOBS["qualified_leads"](spark, awkward_registry)
        national_rollup = JOBS["national_tam_rollup"](spark, awkward_registry)

    assert_matches_reference(leads, awkward_registry, "qualified_leads")
    assert_matches_reference(national_rollup, awkward_registry, "national_tam_rollup")
