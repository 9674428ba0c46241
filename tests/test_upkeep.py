"""Tests for incremental loads into stored tables."""

from __future__ import annotations

import pytest

from garimpo.operators import changes
from garimpo.plans.upkeep import companies, establishments, running_totals
from garimpo.sources.files import Location
from garimpo.sources.registry import Registry
from garimpo.sources.store import TableStore
from tests.support.awkward import generate_edge_case_tables
from tests.support.compare import (
    assert_matches_reference,
    assert_same_rows,
    query,
    settings,
)
from tests.support.outages import outage_at_commit
from tests.support.tables import (
    change,
    cnpj,
    company,
    append_file,
    line,
    office,
    write_tables,
)


def test_load_is_idempotent_and_quarantines_raw_invalid_lines(
    spark, awkward_registry, tmp_path
):
    for _ in range(2):
        loaded_df = companies.load_company_files(spark, awkward_registry, tmp_path)

    assert_matches_reference(loaded_df, awkward_registry, "load_company_files")
    quarantined_rows = (
        TableStore(Location(spark, tmp_path)).read(companies.QUARANTINE_TABLE).collect()
    )
    _, source_rows = query(awkward_registry, "SELECT * FROM empresas_linhas")
    assert {row[:4] for row in quarantined_rows} < set(source_rows)
    assert {row.reason for row in quarantined_rows} == {"blank", "malformed", "bad_key"}


def test_long_field_is_loaded_without_truncation(spark, tmp_path):
    long_name = '";\\ ' * 50_000
    write_tables(
        tmp_path,
        empresas_linhas=[line(1, "2026-06", company(1, razao_social=long_name))],
    )
    assert (
        companies.load_company_files(spark, tmp_path).first().razao_social == long_name
    )


def test_releases_merge_incrementally_in_any_order(spark, awkward_registry, tmp_path):
    for release in ["2026-08", "2026-06", "2026-07", "2026-06"]:
        merged_df = companies.merge_company_releases(
            spark, awkward_registry, tmp_path, release
        )

    assert_matches_reference(merged_df, awkward_registry, "merge_company_releases")


def test_failed_merge_leaves_table_unchanged(spark, awkward_registry, tmp_path):
    def read_merged_rows():
        return (
            TableStore(Location(spark, tmp_path)).read(companies.MERGED_TABLE).collect()
        )

    companies.merge_company_releases(spark, awkward_registry, tmp_path, "2026-06")
    rows_before = read_merged_rows()
    with outage_at_commit():
        companies.merge_company_releases(spark, awkward_registry, tmp_path, "2026-07")

    assert_same_rows(read_merged_rows(), rows_before)


def test_late_changes_do_not_overwrite_newer_rows_or_undo_deletes(spark, tmp_path):
    batches = [
        [
            change(3, 1, "2026-08-01", uf="XB"),
            change(4, 2, "2026-08-01", "D"),
            change(5, 1, None),
        ],
        [
            change(1, 1, "2026-07-01", uf="XC"),
            change(2, 2, "2026-07-01"),
            change(5, 1, None),
        ],
        [change(6, 3, "2026-07-01", "I"), change(7, 1, "2026-09-01", "X")],
    ]
    for batch_index, batch in enumerate(batches):
        data_dir = write_tables(
            tmp_path / str(batch_index),
            estabelecimento=[office(1), office(2)],
            estabelecimento_mudancas=batch,
        )
        current_df = establishments.upsert_establishments(
            spark, data_dir, tmp_path / "store"
        )

    actual = current_df.select("cnpj", "uf", "mudanca_id").collect()
    assert_same_rows(actual, [(cnpj(1), "XB", 3), (cnpj(3), "XA", 6)])
    rejected_df = TableStore(Location(spark, tmp_path / "store")).read(
        establishments.QUARANTINE_TABLE
    )
    assert_same_rows(
        rejected_df.select("mudanca_id", "reason").collect(),
        [(5, "missing_time"), (7, "unknown_operation")],
    )


@pytest.mark.parametrize(
    "specification", ["establishment_history", "stream_status_alerts"]
)
def test_splitting_skewed_establishment_key_preserves_results(
    spark, awkward_registry, specification
):
    registry = Registry(spark, awkward_registry)
    many_partitions_conf = {
        "spark.sql.shuffle.partitions": "40",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    snapshot_df = changes.snapshot_to_entries(registry.establishments)
    changes_df = changes.changes_to_entries(registry.changes)
    with settings(spark, many_partitions_conf):
        if specification == "establishment_history":
            result_df = changes.build_version_history(
                snapshot_df, changes_df, max_rows_per_key=10
            )
        else:
            result_df = changes.detect_status_changes(
                snapshot_df.unionByName(changes_df), max_rows_per_key=10
            )

    assert_matches_reference(result_df, awkward_registry, specification)


def test_tam_update_resumes_after_failure_and_applies_late_changes(spark, tmp_path):
    tables = generate_edge_case_tables(seed=2)
    change_feed = tables.pop("estabelecimento_mudancas")
    data_dir = write_tables(
        tmp_path / "data", **tables, estabelecimento_mudancas=change_feed[:400]
    )
    out_dir = Location(spark, tmp_path / "store")

    with outage_at_commit(after=2):
        running_totals.tam_incremental_update(spark, data_dir, out_dir)
    assert [name.split("/")[1] for name in TableStore(out_dir).deliveries] == [
        "2026-06"
    ]

    append_file(data_dir, "estabelecimento_mudancas", change_feed[400:])
    tam_df = running_totals.tam_incremental_update(spark, data_dir, out_dir)
    assert_matches_reference(tam_df, data_dir, "tam_incremental_update")

    manifest_before = TableStore(out_dir).manifest
    running_totals.tam_incremental_update(spark, data_dir, out_dir)
    assert TableStore(out_dir).manifest == manifest_before


def test_tam_update_applies_smaller_second_batch_for_same_month(spark, tmp_path):
    registry = {
        "estabelecimento": list(map(office, range(5))),
        "empresas": list(map(company, range(5))),
    }
    for batch_index, deleted_ids in enumerate([(1, 2), (3,)]):
        deletes = [
            change(company_id, company_id, "2026-11-01", "D")
            for company_id in deleted_ids
        ]
        data_dir = write_tables(
            tmp_path / str(batch_index), **registry, estabelecimento_mudancas=deletes
        )
        tam_df = running_totals.tam_incremental_update(
            spark, data_dir, tmp_path / "store"
        )

    assert tam_df.first().quantidade == 2
