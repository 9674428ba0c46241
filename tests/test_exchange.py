"""Tests for importing the registry and exporting the published tables."""

from __future__ import annotations

from functools import reduce
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter

from garimpo.cli import main
from garimpo.plans.upkeep.companies import merge_company_releases
from garimpo.sources.database import import_registry
from garimpo.sources.files import Location
from garimpo.sources.registry import Registry
from garimpo.sources.store import TableStore
from tests.support.compare import assert_same_rows, settings
from tests.support.tables import company, line, write_tables

# Placeholder URL: Spark's JDBC calls are mocked, so no database is contacted.
URL = "jdbc:example://registry.invalid/db"


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    store = TableStore(Location(spark, tmp_path))
    for num_rows in (5, 2):
        with store.commit() as commit:
            commit.replace("numbers", spark.range(num_rows))
            commit.append("numbers", spark.range(9, 10))
    return store


def test_release_is_imported_once_in_file_order(spark, tmp_path, capsys):
    names = [f"AÇÚCAR {version}" for version in range(300)]
    csv_text = "\r\n".join(
        line(0, "", company(1, razao_social=name))["linha"] for name in names
    )
    (tmp_path / "empresas.csv").write_bytes(csv_text.encode("latin-1"))
    data_dir = write_tables(tmp_path / "data")
    args = ["import-release", "--release", "2026-07", "--data", str(data_dir)]
    args += ["--files", str(tmp_path / "empresas.csv")]

    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        assert main(args) == 0
    assert main(args) == 1

    assert "already" in capsys.readouterr().err
    stored_rows = Registry(spark, data_dir).company_lines.orderBy("linha_id").collect()
    assert [row.linha for row in stored_rows] == csv_text.split("\r\n")
    assert merge_company_releases(spark, data_dir).first().razao_social == names[-1]


@pytest.mark.parametrize("readers", [1, 4])
def test_partitioned_jdbc_read_imports_each_row_once(spark, tmp_path, readers):
    cnpj_roots = [
        "",
        " 1",
        "0",
        "24999999",
        "25000000",
        "5",
        "75000000",
        "99999999",
        "X",
    ]
    source_dir = write_tables(
        tmp_path / "db", empresas=[company(1, cnpj_basico=key) for key in cnpj_roots]
    )

    def fake_jdbc_read(_reader, _url, table, predicates, properties):
        assert properties == {"fetchsize": "10"}
        source_df = spark.read.parquet(str(source_dir / f"{table}.parquet"))
        return reduce(DataFrame.union, map(source_df.where, predicates))

    with patch.object(DataFrameReader, "jdbc", fake_jdbc_read):
        import_registry(
            URL, Location(spark, tmp_path / "data"), readers, fetchsize="10"
        )

    imported_rows = Registry(spark, tmp_path / "data").companies.collect()
    assert_same_rows(imported_rows, Registry(spark, source_dir).companies.collect())


def test_share_exposes_store_tables_as_views(spark, store):
    assert main(["share", "--store", store.root.path, "--database", "painel"]) == 0
    assert_same_rows(spark.table("painel.numbers").collect(), [(0,), (1,), (9,)])


def test_share_overwrites_jdbc_tables(store):
    with patch.object(DataFrameWriter, "jdbc") as mock_jdbc_write:
        assert main(["share", "--store", store.root.path, "--jdbc-url", URL]) == 0

    mock_jdbc_write.assert_called_once_with(
        URL, "numbers", mode="overwrite", properties={}
    )


def test_only_superseded_folders_are_listed_as_unused(store, capsys):
    assert main(["unused", "--store", store.root.path]) == 0

    unused_paths = capsys.readouterr().out.split()
    assert len(unused_paths) == 2
    assert not set(unused_paths) & set(store.folders("numbers"))
