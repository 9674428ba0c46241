"""Tests for the monthly refresh and its stages, using the CLI for user-facing workflows."""

from __future__ import annotations

import csv
import logging
import shutil
from dataclasses import replace
from pathlib import Path

import pytest

from garimpo.catalog import JOBS
from garimpo.cli import main
from garimpo.plans.funnel import Funnel
from garimpo.plans.monthly import outputs, stages
from garimpo.plans.monthly.outputs import RunFolder
from garimpo.plans.monthly.publishing import publish_marts
from garimpo.plans.monthly.refresh import StageFailedError, refresh, refresh_restart
from garimpo.plans.quality.validation import (
    inspect_outputs,
    validate_outputs,
    validation_report,
)
from garimpo.rules import DEFAULT_RULES
from garimpo.sources.scratch import materialize
from tests.support.compare import assert_same_rows, run_reference_query
from tests.support.tables import company, append_file, office, write_tables

FIRST_STAGES = stages.STAGES[:3]


def command(*args) -> int:
    return main([str(arg) for arg in args])


def read_export_rows(export_dir: Path) -> list[dict]:
    """Read the rows of a CSV export in part-file order, without Spark."""
    rows = []
    for part_path in sorted(export_dir.glob("*.csv")):
        with part_path.open(encoding="utf-8-sig", newline="") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


@pytest.fixture(scope="module")
def finished_run(spark, awkward_registry, tmp_path_factory) -> RunFolder:
    output_dir = tmp_path_factory.mktemp("run")
    assert command("refresh", "--data", awkward_registry, "--out", output_dir) == 0
    return RunFolder(spark, output_dir)


@pytest.fixture
def tiny_registry(tmp_path) -> Path:
    companies = [company(1, porte_empresa="05"), company(2, natureza_juridica=" 3999 ")]
    return write_tables(
        tmp_path / "data",
        estabelecimento=[office(number) for number in range(1, 6)],
        empresas=companies + [company(number) for number in range(3, 6)],
    )


def test_dashboard_tables_match_exported_files(finished_run):
    store = finished_run.store()
    for output in (outputs.LEADS, outputs.MARKET, outputs.RANKING, outputs.SCORES):
        table = store.read(output.name)
        assert_same_rows(
            table.collect(), finished_run.read(output).select(table.columns).collect()
        )


def test_dashboard_exports_are_sorted(finished_run, awkward_registry):
    dashboard_dir = Path(finished_run.root) / "dashboards"
    scores = [
        int(row["score"])
        for row in read_export_rows(dashboard_dir / "leads_qualificados")
    ]
    assert scores and scores == sorted(scores, reverse=True)

    for name, query_name, label_col in [
        ("tam_por_municipio", "tam_by_municipality", "segmento"),
        ("setores_ranking", "sector_ranking", "secao_nome"),
    ]:
        expected = sorted(
            run_reference_query(awkward_registry, query_name),
            key=lambda row: row["posicao"],
        )
        actual = read_export_rows(dashboard_dir / name)
        assert "posicao" not in actual[0]
        assert [(row["municipio_nome"], row[label_col]) for row in actual] == [
            (row["municipio_nome"], row[label_col]) for row in expected
        ]


def test_published_aggregates_exclude_company_level_data(finished_run):
    for _ in range(2):
        assert command("publish-aggregates", "--out", finished_run.root) == 0

    store = finished_run.store(outputs.AGGREGATE_STORE)
    assert set(store.manifest) == {"tam_por_municipio", "setores_ranking"}
    market_df = finished_run.read(outputs.MARKET)
    assert_same_rows(store.read("tam_por_municipio").collect(), market_df.collect())


def test_finished_run_has_all_outputs(finished_run):
    output_stats = inspect_outputs(finished_run).collect()
    assert len(output_stats) == 7
    assert all(
        row.present and row.row_count > 0 and row.size_bytes > 0 for row in output_stats
    )


def test_publishing_overwrites_previous_rows(
    spark, awkward_registry, tiny_registry, tmp_path
):
    publish_marts(spark, awkward_registry, tmp_path)
    assert (
        command(
            "share", "--store", tmp_path / outputs.DASHBOARD_STORE, "--database", "bi"
        )
        == 0
    )
    publish_marts(spark, tiny_registry, tmp_path)

    store = RunFolder(spark, tmp_path).store()
    assert [store.read(name).count() for name in outputs.DASHBOARD_TABLES] == [
        4,
        2,
        1,
        4,
    ]
    assert [spark.table(f"bi.{name}").count() for name in outputs.DASHBOARD_TABLES] == [
        4,
        2,
        1,
        4,
    ]


@pytest.mark.usefixtures("spark")
def test_stages_run_individually_and_pass_validation(tiny_registry, tmp_path, caplog):
    caplog.set_level(logging.INFO, "garimpo")
    for stage in stages.STAGES:
        assert command(stage.name, "--data", tiny_registry, "--out", tmp_path) == 0

    assert "Cleaning loaded 5 rows, kept 4 and discarded 1" in caplog.messages
    assert "Validation passed" in caplog.messages


@pytest.mark.usefixtures("spark")
@pytest.mark.parametrize(
    ("stage", "named"),
    [
        ("sectors", "empresas_raw"),
        ("prepare", "empresas_raw"),
        ("score", "empresas_segmentadas"),
        (
            "validate",
            "leads_qualificados, tam_por_municipio, setores_ranking, dashboard_store",
        ),
        ("publish-aggregates", "tam_por_municipio"),
    ],
)
def test_stage_reports_missing_input(tmp_path, capsys, stage, named):
    assert command(stage, "--out", tmp_path) == 1
    assert named in capsys.readouterr().err


@pytest.mark.usefixtures("spark")
def test_refresh_stops_and_reports_failed_stage(tmp_path, capsys):
    assert command("refresh", "--data", tmp_path / "nowhere", "--out", tmp_path) == 1
    assert "Stage extract failed" in capsys.readouterr().err
    assert not list(tmp_path.rglob("*.csv"))


def test_resume_skips_only_stages_with_unchanged_inputs_and_outputs(
    spark, tiny_registry, tmp_path
):
    run = RunFolder(spark, tmp_path)

    def resume_refresh(rules=DEFAULT_RULES) -> list[str]:
        funnel = Funnel(spark, tiny_registry, rules)
        return list(refresh(funnel, run, resume=True, stages=FIRST_STAGES).values())

    assert resume_refresh() == ["done"] * 3
    mtimes = {path: path.stat().st_mtime_ns for path in tmp_path.rglob("*.csv")}
    assert resume_refresh() == ["skipped"] * 3
    assert mtimes == {path: path.stat().st_mtime_ns for path in tmp_path.rglob("*.csv")}

    (tmp_path / "raw" / "caged_saldo_setores" / "_SUCCESS").unlink()
    assert resume_refresh() == ["skipped", "done", "done"]

    append_file(tiny_registry, "empresas", [company(9)])
    assert resume_refresh() == ["done"] * 3
    assert resume_refresh(replace(DEFAULT_RULES, lead_cut=50)) == ["done"] * 3


def test_resume_republishes_missing_dashboard_store(spark, tiny_registry, tmp_path):
    funnel = Funnel(spark, tiny_registry)
    run = RunFolder(spark, tmp_path)
    refresh(funnel, run)
    shutil.rmtree(tmp_path / outputs.DASHBOARD_STORE)

    assert (
        list(refresh(funnel, run, resume=True).values())
        == ["skipped"] * 3 + ["done"] * 2
    )


@pytest.mark.parametrize("outage_in", ["extract", "validate"])
def test_restart_row_counts_match_stored_outputs(
    spark, finished_run, awkward_registry, outage_in
):
    report = refresh_restart(spark, awkward_registry, outage_in=outage_in).collect()

    row_counts = [finished_run.read(stage.stores[0]).count() for stage in stages.STAGES]
    failed_idx = [stage.name for stage in stages.STAGES].index(outage_in)
    null_padding = [None] * (len(row_counts) - failed_idx)
    assert [row.row_count for row in report] == row_counts[
        :failed_idx
    ] + null_padding + row_counts


def test_restart_recounts_output_when_stage_reruns(spark, tiny_registry, monkeypatch):
    def refresh_with_new_data(_funnel, run, *, resume=False, **options):
        if resume:
            append_file(tiny_registry, "empresas", [company(3)])
        return refresh(Funnel(spark, tiny_registry), run, resume=resume, **options)

    monkeypatch.setattr("garimpo.plans.monthly.refresh.refresh", refresh_with_new_data)
    extracts = (
        refresh_restart(spark, tiny_registry).where("stage = 'extract'").collect()
    )

    assert extracts == [(1, "extract", "done", 5), (2, "extract", "done", 6)]


def test_corrupted_outputs_are_detected_and_rebuilt(spark, tiny_registry, tmp_path):
    run = RunFolder(spark, tmp_path)

    def run_stale_stages() -> list[str]:
        statuses = refresh(Funnel(spark, tiny_registry), run, resume=True)
        return [stage for stage, status in statuses.items() if status == "done"]

    def get_warnings() -> set[tuple]:
        report = validation_report(spark, tiny_registry, tmp_path).where(
            "status <> 'ok'"
        )
        return set(report.select("check_name", "status").collect())

    run_stale_stages()
    assert get_warnings() == set()

    leads_df = materialize(run.read(outputs.LEADS))
    run.replace(
        outputs.LEADS, leads_df.union(leads_df.withColumn("score", leads_df.score - 20))
    )
    assert get_warnings() == {("duplicate_leads", "above"), ("score_min", "below")}
    run.export(outputs.LEADS).replace(leads_df.drop("score"))
    assert get_warnings() == {("score_min", "missing"), ("score_max", "missing")}
    run.export(outputs.LEADS).replace(leads_df.drop("cnpj_basico"))
    assert get_warnings() == {("duplicate_leads", "missing")}
    assert run_stale_stages() == ["score", "validate"]

    shutil.rmtree(tmp_path / outputs.DASHBOARD_STORE / outputs.LEADS.name)
    assert (
        inspect_outputs(run).where("NOT present").first().output_name
        == outputs.DASHBOARD_STORE
    )
    assert run_stale_stages() == ["score", "validate"]

    append_file(
        tiny_registry,
        "volumes_esperados",
        [{"municipio_nome": "ALTO", "minimo": 9, "maximo": 99}],
    )
    assert run_stale_stages() == ["validate"]
    assert get_warnings() == {("volume", "below")}

    next(
        (tmp_path / outputs.DASHBOARD_STORE / outputs.LEADS.name).rglob("*.parquet")
    ).unlink()
    assert run.missing_outputs() == [outputs.DASHBOARD_STORE]


def test_resume_detects_input_change_with_same_file_size(
    spark, tiny_registry, tmp_path
):
    run = RunFolder(spark, tmp_path)
    region_path = tiny_registry / "municipios_dim.parquet"
    for code, expected_count in (("0101", 5), ("0103", 0)):
        shutil.rmtree(region_path)
        append_file(
            tiny_registry, "municipios_dim", [{"rf": code, "municipio_nome": "ALTO"}]
        )
        refresh(
            Funnel(spark, tiny_registry), run, resume=True, stages=stages.STAGES[:1]
        )
        assert run.read(outputs.EXTRACT).count() == expected_count


@pytest.mark.usefixtures("spark")
def test_run_command_applies_options_and_saves_result(tiny_registry, tmp_path):
    (tmp_path / "rules.json").write_text('{"lead_cut": 80}')
    job_args = ["--rules", tmp_path / "rules.json", "--set", "quiet_since=2026-01-01"]
    save_args = ["--save", tmp_path, "--format", "csv"]

    assert (
        command("run", "open_leads", "--data", tiny_registry, *job_args, *save_args)
        == 0
    )
    assert [
        row["cnpj_basico"] for row in read_export_rows(tmp_path / "open_leads")
    ] == ["00000001"]


def test_run_command_rejects_unknown_job_option(capsys):
    assert command("run", "top_sectors", "--set", "bottom=3") == 1
    assert "bottom" in capsys.readouterr().err


def test_list_command_shows_all_jobs(capsys):
    assert command("list") == 0
    assert set(JOBS) <= set(capsys.readouterr().out.split())
