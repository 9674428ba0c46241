"""Test that streaming results match the reference regardless of batching, restarts and replays."""

from __future__ import annotations

import shutil
import time
from concurrent.futures import ThreadPoolExecutor

import pytest

from garimpo.catalog import JOBS
from garimpo.errors import MissingInputError
from garimpo.sources.files import Location
from garimpo.sources.store import BatchId, TableStore
from garimpo.streaming.alerts import FOLLOW_UP_TABLE, stream_change_follow_up
from garimpo.streaming.ingest import REPORT_TABLE, stream_company_files
from garimpo.streaming.runner import BATCH_BYTES_SETTING, INTERVAL_SETTING, StreamJob
from tests.support.awkward import generate_edge_case_tables
from tests.support.compare import assert_matches_reference, assert_same_rows, settings
from tests.support.outages import outage_at_commit
from tests.support.tables import (
    change,
    company,
    contact,
    append_file,
    line,
    root,
    write_tables,
)

SOURCE_TABLES_BY_JOB = {
    "stream_company_files": ["empresas_linhas"],
    "stream_sector_counts": ["estabelecimento_mudancas"],
    "stream_new_leads": ["estabelecimento_mudancas"],
    "stream_status_alerts": ["estabelecimento_mudancas"],
    "stream_employment_balance": ["movimentos_emprego"],
    "stream_change_follow_up": ["estabelecimento_mudancas", "prospeccoes"],
}
NUM_PARTS = 4


@pytest.mark.parametrize("name", SOURCE_TABLES_BY_JOB)
def test_stream_matches_reference_across_restarts_replays_and_batch_sizes(
    spark, tmp_path, name
):
    tables = generate_edge_case_tables(seed=3)
    first_parts = {
        source: tables[source][::NUM_PARTS] for source in SOURCE_TABLES_BY_JOB[name]
    }
    data_dir = write_tables(tmp_path / "data", **(tables | first_parts))
    out_dir = tmp_path / "out"

    def append_part(part_index: int) -> None:
        for source in SOURCE_TABLES_BY_JOB[name]:
            append_file(data_dir, source, tables[source][part_index::NUM_PARTS])

    def run_and_verify() -> None:
        assert_matches_reference(JOBS[name](spark, data_dir, out_dir), data_dir, name)

    run_and_verify()

    # Force a replay: the batch is in the store but missing from Spark's commit log.
    (commit_log_dir,) = out_dir.glob("*/_checkpoint/commits")
    shutil.rmtree(commit_log_dir)
    run_and_verify()

    append_part(1)
    with outage_at_commit():
        JOBS[name](spark, data_dir, out_dir)

    append_part(2)
    append_part(3)
    with settings(spark, {BATCH_BYTES_SETTING: "1"}):
        run_and_verify()


def test_running_stream_ingests_new_files(spark, tmp_path):
    def wait_for_line_count(expected: int) -> None:
        deadline = time.monotonic() + 120
        while True:
            store = TableStore(Location(spark, tmp_path) / "company_files")
            if (
                REPORT_TABLE in store
                and store.read(REPORT_TABLE).first().line_count == expected
            ):
                return
            assert time.monotonic() < deadline
            time.sleep(0.5)

    append_file(tmp_path, "empresas_linhas", [line(1, "2026-06", company(1))])
    with settings(spark, {INTERVAL_SETTING: "1 second"}), ThreadPoolExecutor() as pool:
        pool.submit(stream_company_files, spark, tmp_path, tmp_path)
        try:
            wait_for_line_count(1)
            append_file(tmp_path, "empresas_linhas", [line(2, "2026-06", company(2))])
            wait_for_line_count(2)
        finally:
            for query in spark.streams.active:
                query.stop()


def test_restart_fails_when_checkpoint_is_missing(spark, awkward_registry, tmp_path):
    stream_company_files(spark, awkward_registry, tmp_path)
    shutil.rmtree(tmp_path / "company_files" / "_checkpoint")

    with pytest.raises(MissingInputError, match="checkpoint"):
        stream_company_files(spark, awkward_registry, tmp_path)


def test_empty_source_directory_produces_empty_table(spark, tmp_path):
    (tmp_path / "empresas_linhas.parquet").mkdir()
    assert stream_company_files(spark, tmp_path).collect() == []


def test_follow_up_joins_edge_case_and_late_rows_exactly_once(spark, tmp_path):
    def append_and_run(changes: list[dict], contacts: list[dict]) -> list:
        append_file(tmp_path, "estabelecimento_mudancas", changes)
        append_file(tmp_path, "prospeccoes", contacts)
        return stream_change_follow_up(spark, tmp_path, tmp_path / "out").collect()

    first_change = change(1, 1, "2026-07-01")
    null_key_change = change(2, 1, "2026-07-01", cnpj_basico=None)
    expected = [(1, 1, root(1), 0, None), (1, None, root(1), 86_400, None)]
    actual = append_and_run(
        [
            first_change,
            first_change,
            null_key_change,
            change(3, 1, None),
            change(4, 2, "2026-07-01", cnpj_basico=""),
        ],
        [
            contact(1, 1, "2026-07-01"),
            contact(None, 1, "2026-07-02"),
            contact(2, 1, "2026-07-02", cnpj_basico=None),
            contact(3, 1, None),
            contact(4, 3, "2026-07-01"),
        ],
    )
    assert_same_rows(actual, expected)
    assert_same_rows(append_and_run([], []), expected)

    # A previously seen ID is treated as a duplicate, even if its company or timestamp differs.
    duplicate_contacts = [contact(1, 1, "2026-07-03"), contact(None, 1, "2026-07-04")]
    assert_same_rows(
        append_and_run([change(1, 3, "2026-07-01")], duplicate_contacts), expected
    )

    just_before_window_end = "2026-07-07T23:59:59.999999"
    late_contacts = [
        contact(5, 2, just_before_window_end, cnpj_basico="", convertido=True)
    ]
    expected.append((4, 5, "", 604_799, True))
    assert_same_rows(
        append_and_run([], [*late_contacts, contact(6, 1, "2026-07-08")]), expected
    )

    expected.append((5, 4, root(3), 604_799, None))
    out_of_order_changes = [
        change(5, 3, "2026-06-24T00:00:00.000001"),
        change(6, 3, "2026-06-24"),
    ]
    assert_same_rows(append_and_run(out_of_order_changes, []), expected)


def test_follow_up_restart_fails_when_event_log_is_missing(spark, tmp_path):
    job = StreamJob(spark, tmp_path, "change_follow_up")
    (job.store.root / "_checkpoint" / "metadata").create_text("")
    with job.store.commit(BatchId("change_follow_up")) as commit:
        commit.replace(FOLLOW_UP_TABLE, spark.range(1))

    with pytest.raises(MissingInputError, match="event log"):
        stream_change_follow_up(spark, write_tables(tmp_path / "data"), tmp_path)
