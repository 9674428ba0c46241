"""Tests for read, shuffle and write volumes on synthetic inputs that make a naive plan costly."""

from __future__ import annotations

import shutil
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from garimpo.catalog import JOBS
from garimpo.operators import graph
from garimpo.operators.similarity import find_similar_pairs
from garimpo.plans.funnel import Funnel
from garimpo.plans.monthly import stages
from garimpo.plans.monthly.outputs import RunFolder
from garimpo.plans.monthly.refresh import refresh
from tests.support.compare import settings
from tests.support.costs import cost_of
from tests.support.tables import (
    change,
    company,
    contact,
    instant,
    append_file,
    line,
    office,
    root,
    write_tables,
)

NUM_COMPANIES = 40_000
MULTI_PARTITION_SETTINGS = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="module")
def country(tmp_path_factory):
    """Write a national registry with 5% of its companies in the region and no leads yet."""
    municipalities = ["0101"] + ["0909"] * 19
    return write_tables(
        tmp_path_factory.mktemp("country"),
        estabelecimento=[
            office(n, municipio=municipalities[n % 20], cnae_fiscal=None)
            for n in range(NUM_COMPANIES)
        ],
        empresas=[company(n) for n in range(NUM_COMPANIES)],
    )


@pytest.mark.parametrize(
    "name",
    [
        "upsert_establishments",
        "merge_company_releases",
        "tam_incremental_update",
        "stream_status_alerts",
        "stream_new_leads",
        "stream_sector_counts",
    ],
)
def test_single_change_is_processed_incrementally(spark, country, tmp_path, name):
    data_dir = shutil.copytree(country, tmp_path / "data")
    statuses = ["02", "08"]
    backlog = [
        change(n, n, "2026-07-01", situacao_cadastral=statuses[n % 2])
        for n in range(20_000)
    ]
    append_file(data_dir, "estabelecimento_mudancas", backlog)
    before_df = JOBS[name](spark, data_dir, tmp_path / "out")

    # Rotate the change feed: empty the backlog file and add a new file with a single change.
    max((data_dir / "estabelecimento_mudancas.parquet").iterdir()).unlink()
    append_file(data_dir, "estabelecimento_mudancas", [])
    new_changes = [change(30_000, 10_001, "2026-08-01")]
    append_file(data_dir, "estabelecimento_mudancas", new_changes)
    append_file(
        data_dir,
        "empresas_linhas",
        [line(1, "2026-08", company(10_001, razao_social="NOVA"))],
    )
    with cost_of(spark, tmp_path) as metrics:
        after_df = JOBS[name](spark, data_dir, tmp_path / "out")

    assert after_df.exceptAll(before_df).count() == 1
    assert (
        metrics.read < NUM_COMPANIES / 4
        and metrics.shuffled < 50
        and metrics.written < 5
    )


def test_large_extraction_scans_each_table_once(spark, country, tmp_path, monkeypatch):
    monkeypatch.setattr("garimpo.plans.funnel.LARGE_TABLE_BYTES", 0)
    no_auto_broadcast = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    with settings(spark, no_auto_broadcast), cost_of(spark, tmp_path) as metrics:
        assert Funnel(spark, country).extracted.count() == NUM_COMPANIES / 20

    assert metrics.read < 2.5 * NUM_COMPANIES and metrics.shuffled < NUM_COMPANIES / 5


def test_refresh_restart_counts_each_stored_output_once(spark, country, tmp_path):
    with cost_of(spark, tmp_path) as baseline_metrics:
        refresh(Funnel(spark, country), RunFolder(spark))
    with cost_of(spark, tmp_path) as restart_metrics:
        JOBS["refresh_restart"](spark, country)

    # The restart job counts the extracted and prepared rows, then rereads the latter to resume.
    assert restart_metrics.read - baseline_metrics.read < 3.5 * NUM_COMPANIES / 20


def test_shuffle_is_bounded_for_ownership_cycles_and_long_chains(spark, tmp_path):
    chain_df = spark.range(10_000, 15_000).selectExpr("id AS parent", "id + 1 AS child")
    cycles_df = spark.range(1_499).selectExpr("stack(2, id, id + 1, id + 1, id)")
    weights_df = spark.range(15_001).selectExpr("id AS vertex", "1L AS companies")
    with cost_of(spark, tmp_path) as metrics:
        sums = dict(
            graph.sum_descendant_weights(
                chain_df.union(cycles_df), weights_df
            ).collect()
        )

    expected_chain_sums = {vertex: 15_000 - vertex for vertex in range(10_000, 15_000)}
    assert sums == dict.fromkeys(range(1_500), 1_499) | expected_chain_sums
    assert metrics.shuffled < 100_000


def test_job_count_is_bounded_for_long_paths(spark, tmp_path):
    memberships_df = spark.range(1_000).selectExpr(
        "id AS hub", "explode(array(id, id + 1)) AS vertex"
    )
    source_df, targets_df = (
        spark.range(*span).toDF("vertex") for span in ((0, 1), (1_000, 1_002))
    )
    with cost_of(spark, tmp_path) as metrics:
        nearest_sources = graph.find_nearest_sources(
            memberships_df, source_df, targets_df
        ).collect()

    assert sorted(nearest_sources) == [(1_000, 1_000, 0), (1_001, None, None)]
    assert metrics.jobs < 80


def test_similarity_join_avoids_skew_on_repeated_names(spark):
    name_expr = "concat('COMERCIO DE PECAS E SERVICOS ZIR LTDA', IF(id % 2 = 0, '', '.')) AS name"
    names_df = spark.range(600).selectExpr("'g' AS place", "id AS key", name_expr)
    with settings(spark, MULTI_PARTITION_SETTINGS):
        pairs_df = find_similar_pairs(names_df, "place", "key", 0.8, tile=30).where(
            "similarity < 1"
        )
        partition_sizes = [
            row["count"]
            for row in pairs_df.groupBy(F.spark_partition_id()).count().collect()
        ]

    assert sum(partition_sizes) == 300 * 300 and max(partition_sizes) < 0.2 * sum(
        partition_sizes
    )


def test_activity_pairs_avoid_skew_on_long_activity_lists(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("garimpo.plans.market.sectors.TILE_CODES", 16)
    codes = [f"{n:07d}" for n in range(200)]
    code_lists = [codes, codes, codes[:16], codes[:17]]
    write_tables(
        tmp_path,
        estabelecimento=[
            office(n, cnae_fiscal=None, cnae_fiscal_secundaria=",".join(code_list))
            for n, code_list in enumerate(code_lists)
        ],
    )
    with settings(spark, MULTI_PARTITION_SETTINGS), cost_of(spark, tmp_path) as metrics:
        pairs = JOBS["activity_pairs"](spark, tmp_path).collect()

    expected = [
        (a, b, sum(b in code_list for code_list in code_lists))
        for a, b in combinations(codes, 2)
    ]
    assert sorted(pair[:3] for pair in pairs) == expected
    assert metrics.most_sent < 0.25 * len(expected)


def test_follow_up_stream_avoids_skew_from_duplicates_and_hot_keys(spark, tmp_path):
    base_contact = {
        "cnpj_basico": root(1),
        "contatado_em": instant("2026-07-02"),
        "registrado_em": instant("2026-07-02"),
    }
    write_tables(
        tmp_path,
        estabelecimento_mudancas=[change(1, 1, "2026-07-01")] * 20_000,
        prospeccoes=[base_contact | {"contato_id": n} for n in range(3_000)],
    )
    with settings(spark, MULTI_PARTITION_SETTINGS), cost_of(spark, tmp_path) as metrics:
        pairs_df = JOBS["stream_change_follow_up"](spark, tmp_path)

    assert pairs_df.count() == 3_000 and metrics.most_received < 2_500


def test_follow_up_stream_keeps_only_deduplication_state(spark, tmp_path):
    write_tables(
        tmp_path,
        estabelecimento_mudancas=[change(n, n, "2026-07-01") for n in range(100)],
        prospeccoes=[contact(n, n, "2026-07-02") for n in range(100)],
    )
    assert (
        JOBS["stream_change_follow_up"](spark, tmp_path, tmp_path / "out").count()
        == 100
    )

    (checkpoint,) = tmp_path.glob("out/*/_checkpoint")
    state_metadata_df = spark.read.format("state-metadata").load(str(checkpoint))
    assert [row.operatorName for row in state_metadata_df.collect()] == [
        "dedupe",
        "dedupe",
    ]


@pytest.mark.parametrize("compacted", [False, True])
def test_new_contact_does_not_scan_events_outside_join_window(
    spark, tmp_path, monkeypatch, compacted
):
    def append_and_run(changes: list[dict], contacts: list[dict]):
        append_file(tmp_path, "estabelecimento_mudancas", changes)
        append_file(tmp_path, "prospeccoes", contacts)
        return JOBS["stream_change_follow_up"](spark, tmp_path, tmp_path / "out")

    with monkeypatch.context() as patched:
        if compacted:
            patched.setattr("garimpo.sources.store.MAX_FOLDERS", 1)
            patched.setattr("garimpo.streaming.alerts.MAX_FOLDERS", 1)
        append_and_run(
            [change(n, n, f"2026-01-{n % 28 + 1:02d}") for n in range(NUM_COMPANIES)],
            [],
        )
        append_and_run([change(NUM_COMPANIES, 1, "2026-07-01")], [])
    with cost_of(spark, tmp_path) as metrics:
        pairs_df = append_and_run([], [contact(1, 1, "2026-07-02")])

    assert pairs_df.select("mudanca_id", "contato_id").collect() == [(NUM_COMPANIES, 1)]
    assert metrics.read < NUM_COMPANIES / 10 and metrics.shuffled < 50
