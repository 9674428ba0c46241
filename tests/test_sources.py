"""Tests for CSV exports, the table store and scratch storage. Edge-case strings are synthetic."""

from __future__ import annotations

import csv
from pathlib import Path
from unittest.mock import Mock

import pytest
from hypothesis import example, given, strategies
from hypothesis import settings as hypothesis_settings

from garimpo.errors import ConfigurationError, MissingInputError
from garimpo.functions.sql import create_literal_df
from garimpo.plans.upkeep.exports import (
    StatePartitionedExport,
    csv_export_round_trip,
    store_registry_by_state,
)
from garimpo.sources.csv import CsvExport
from garimpo.sources.files import Location
from garimpo.sources.registry import Registry
from garimpo.sources.schemas import text_schema
from garimpo.sources.scratch import (
    SHARED_FOLDER_SETTING,
    materialize,
    new_scratch_folder,
    staged,
)
from garimpo.sources.store import BatchId, TableStore
from tests.support.compare import assert_same_rows, query
from tests.support.tables import office, write_tables

CELL_STRATEGY = strategies.none() | strategies.text(
    ' \t\r\n",\\#a0é😀\ufeff\x00', max_size=6
)


@pytest.fixture
def place(spark, tmp_path) -> Location:
    return Location(spark, tmp_path)


@hypothesis_settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(
    strategies.lists(
        strategies.tuples(CELL_STRATEGY, CELL_STRATEGY), min_size=1, max_size=40
    )
)
@example([("NA", "null"), ("007.0", "x" * 50_000), (None, None), ("", "")])
def test_csv_round_trip_preserves_arbitrary_text(spark, rows):
    schema = text_schema("left right")
    export = CsvExport(new_scratch_folder(spark, "test"), "cells")
    export.replace(create_literal_df(spark, schema.names, rows).to(schema))

    assert_same_rows(export.read(schema).collect(), rows)


def test_csv_export_writes_header_bom_and_doubled_quotes(spark, place):
    export = CsvExport(place, "names")
    export.replace(create_literal_df(spark, ["id", "name"], [["01", 'BAR "É"']]))

    (part_file,) = Path(export.location).glob("*.csv")
    assert part_file.read_bytes() == 'id,name\n01,"BAR ""É"""\n'.encode("utf-8-sig")
    with part_file.open(encoding="utf-8-sig") as csv_file:
        assert list(csv.DictReader(csv_file)) == [{"id": "01", "name": 'BAR "É"'}]


def test_csv_read_rejects_mismatched_header(spark, place):
    export = CsvExport(place, "names")
    export.replace(create_literal_df(spark, ["name", "id"], [["A", "1"]]))

    with pytest.raises(Exception, match="header does not conform"):
        export.read(text_schema("id name")).collect()


def test_csv_export_overwrites_previous_export(
    spark, small_registry, awkward_registry, tmp_path
):
    (tmp_path / "notes.txt").write_text("kept")
    csv_export_round_trip(spark, small_registry, tmp_path)
    actual_df = csv_export_round_trip(
        spark, awkward_registry, tmp_path, columns=["cep", "cnpj"]
    )

    _, expected = query(
        awkward_registry, "SELECT nullif(cep, ''), cnpj FROM estabelecimento"
    )
    assert_same_rows(actual_df.collect(), expected)
    assert (tmp_path / "notes.txt").exists()


def test_state_partitions_preserve_all_distinct_rows(spark, awkward_registry, tmp_path):
    for _ in range(2):
        store_registry_by_state(spark, awkward_registry, tmp_path)

    _, expected = query(awkward_registry, "SELECT DISTINCT * FROM estabelecimento")
    assert_same_rows(Registry(spark, tmp_path).establishments.collect(), expected)


def test_export_does_not_overwrite_input(spark, tmp_path):
    write_tables(tmp_path, estabelecimento=[office(1)])

    with pytest.raises(ConfigurationError, match="left alone"):
        store_registry_by_state(spark, tmp_path, out_dir=tmp_path)

    assert Registry(spark, tmp_path).establishments.count() == 1


def test_state_partition_is_read_and_overwritten_in_isolation(
    spark, awkward_registry, place
):
    export = StatePartitionedExport(place)
    export.replace_all(Registry(spark, awkward_registry).establishments)
    other_files = [
        path
        for path in Path(export.location).glob("*/*.parquet")
        if "=XB" not in str(path)
    ]
    for path in other_files:
        path.write_text("made unreadable for the test")

    export.replace_states(materialize(export.read("XB").limit(3)))

    assert [row.uf for row in export.read("XB").collect()] == ["XB"] * 3
    assert other_files and all(
        path.read_text() == "made unreadable for the test" for path in other_files
    )


def test_failed_commit_leaves_store_unchanged(spark, place):
    with TableStore(place).commit(BatchId("feed", 0)) as commit:
        commit.replace("a", spark.range(1))
        commit.append("b", spark.range(1))

    with pytest.raises(InterruptedError), TableStore(place).commit(
        BatchId("feed", 1)
    ) as commit:
        commit.replace("a", spark.range(5))
        commit.append("b", spark.range(5))
        raise InterruptedError

    store = TableStore(place)
    assert (store.read("a").count(), store.read("b").count()) == (1, 1)
    assert store.includes(BatchId("feed", 0))
    assert not store.includes(BatchId("feed", 1))


def test_stale_writer_cannot_commit(spark, place):
    first_writer = TableStore(place)
    stale_writer = TableStore(place)
    with first_writer.commit() as commit:
        commit.replace("a", spark.range(1))

    with pytest.raises(FileExistsError), stale_writer.commit() as commit:
        commit.replace("a", spark.range(2))

    assert TableStore(place).read("a").count() == 1


def test_fragmented_table_is_compacted(spark, place, monkeypatch):
    monkeypatch.setattr("garimpo.sources.store.MAX_FOLDERS", 2)
    store = TableStore(place)
    for batch_id in range(3):
        with store.commit(BatchId("feed", batch_id)) as commit:
            commit.append("a", spark.range(batch_id, batch_id + 1))

    assert TableStore(place).deliveries == {"feed": 2}
    assert len(store.folders("a")) == 1
    assert_same_rows(store.read("a").collect(), [(0,), (1,), (2,)])


@pytest.mark.parametrize(("max_folders", "max_listed"), [(100, 500), (2, 0)])
def test_upsert_updates_and_deletes_rows(
    spark, place, monkeypatch, max_folders, max_listed
):
    monkeypatch.setattr("garimpo.sources.store.MAX_FOLDERS", max_folders)
    monkeypatch.setattr("garimpo.sources.store.MAX_LISTED_KEYS", max_listed)
    store = TableStore(place)
    with store.commit() as commit:
        commit.replace(
            "a",
            create_literal_df(spark, ["value", "id"], [("old", n) for n in range(4)]),
            "id",
        )
    store.create_views("upserted")
    for delta in (
        [("new", 1), ("", 2), ("", 3)],
        [("newer", 1), ("back", 3)],
        [("added", 4)],
    ):
        with store.commit() as commit:
            commit.upsert(
                "a",
                create_literal_df(spark, ["value", "id"], delta),
                "id",
                "value = ''",
            )

    expected = [("old", 0), ("newer", 1), ("back", 3), ("added", 4)]
    assert_same_rows(TableStore(place).read("a").collect(), expected)
    assert_same_rows(spark.table("upserted.a").collect(), expected)
    assert_same_rows(store.read_matching("a", spark.range(3)).collect(), expected[:2])


def test_missing_table_error_includes_table_name(place):
    with pytest.raises(MissingInputError, match="absent_table"):
        TableStore(place).read("absent_table")


def test_scratch_tables_are_written_to_shared_folder(spark):
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING)
    assert all(shared_dir in file for file in materialize(spark.range(3)).inputFiles())


def test_staged_table_is_deleted_on_context_exit(spark):
    shared_dir = Path(spark.conf.get(SHARED_FOLDER_SETTING))
    paths_before = set(shared_dir.iterdir())

    with staged(spark.range(3)) as staged_df:
        assert staged_df.count() == 3

    assert set(shared_dir.iterdir()) == paths_before


def test_scratch_storage_on_cluster_requires_shared_folder():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = None
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    mock_spark.sparkContext.master = "yarn"

    with pytest.raises(ConfigurationError, match=SHARED_FOLDER_SETTING):
        new_scratch_folder(mock_spark, "test")
