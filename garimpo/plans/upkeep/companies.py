"""Load the monthly company files and merge them into the company table."""

from __future__ import annotations

import os
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from garimpo.errors import ConfigurationError
from garimpo.functions.sql import literal
from garimpo.operators.company_files import (
    ACCEPTED,
    FIELDS,
    LINEAGE_COLUMNS,
    parse_accepted_records,
    get_rejected_lines,
)
from garimpo.operators.ordering import number_rows
from garimpo.session import run_concurrently
from garimpo.sources.files import PathLike
from garimpo.sources.registry import Registry
from garimpo.sources.schemas import COMPANY_LINES
from garimpo.sources.scratch import resolve_output_folder
from garimpo.sources.store import Commit, TableStore

LOADED_TABLE = "empresas_carregadas"
QUARANTINE_TABLE = "linhas_rejeitadas"
MERGED_TABLE = "empresas"

# Line IDs consist of the release month (yyyyMM) followed by this many digits.
_LINE_ID_DIGITS = 13


def import_release(
    spark: SparkSession,
    data_dir: PathLike,
    input_path: PathLike,
    release: date,
    encoding: str,
) -> None:
    """Append all text files of a monthly release to the raw lines table in ``data_dir``.

    Line IDs increase with file name and line position. To keep them unique, re-importing a release
    raises ``ConfigurationError``.
    """
    registry = Registry(spark, data_dir)
    month = f"{release:%Y-%m}"
    table = registry.folder / f"{COMPANY_LINES.name}.parquet"
    if (
        table.exists()
        and not registry.company_lines.where(f"remessa = '{month}'").isEmpty()
    ):
        raise ConfigurationError(f"Release {month} is already in {table}")
    lines = spark.read.text(os.fspath(input_path)).selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS read_order",
        "_metadata.file_name AS arquivo",
        f"decode(binary(value), {literal(encoding)}) AS linha",
    )
    number_rows(lines, ["path", "block", "read_order"]).selectExpr(
        f"{release:%Y%m}{'0' * _LINE_ID_DIGITS} + posicao AS linha_id",
        f"'{month}' AS remessa",
        "arquivo",
        "linha",
    ).write.parquet(table.path, mode="append")


def load_company_files(
    spark: SparkSession, data_dir: PathLike, out_dir: PathLike | None = None
) -> DataFrame:
    """Load the company files into a table, quarantine malformed lines, and return all stored lines.

    The load is idempotent: lines that are already stored are skipped.
    """
    store = TableStore(resolve_output_folder(spark, out_dir, "company-files"))
    lines = Registry(spark, data_dir).company_lines
    for table in (LOADED_TABLE, QUARANTINE_TABLE):
        if table in store:
            lines = lines.join(store.read(table), LINEAGE_COLUMNS, "anti")
    with store.commit() as commit:
        append_lines(commit, lines)

    accepted = store.read(LOADED_TABLE).withColumn("outcome", F.lit(ACCEPTED))
    rejected = store.read(QUARANTINE_TABLE).withColumnRenamed("reason", "outcome")
    stored_lines = accepted.unionByName(rejected, allowMissingColumns=True)
    return stored_lines.select("linha_id", "remessa", "outcome", *FIELDS)


def append_lines(commit: Commit, lines: DataFrame) -> list[DataFrame]:
    """Append valid lines to the loaded table, quarantine the rest, and return both as written."""
    return run_concurrently(
        lines.sparkSession,
        partial(commit.append, LOADED_TABLE, parse_accepted_records(lines)),
        partial(commit.append, QUARANTINE_TABLE, get_rejected_lines(lines)),
    )


def merge_company_releases(
    spark: SparkSession,
    data_dir: PathLike,
    out_dir: PathLike | None = None,
    release: str | None = None,
) -> DataFrame:
    """Upsert the given ``release`` (all releases by default) into the stored company table.

    The table is initialized from the registry snapshot. ``outcome`` marks each company as
    ``inserted``, ``updated`` or ``unchanged`` relative to that snapshot. Subsequent merges read and
    write only the companies present in the release.
    """
    registry = Registry(spark, data_dir)
    store = TableStore(resolve_output_folder(spark, out_dir, "companies"))
    lines = registry.company_lines
    if release is not None:
        lines = lines.where(F.col("remessa") == release)
    updates = parse_accepted_records(lines)
    with store.commit() as commit:
        if MERGED_TABLE in store:
            existing, write = store.read_matching(MERGED_TABLE, updates), commit.upsert
        else:
            existing, write = (
                _with_null_merge_metadata(registry.companies),
                commit.replace,
            )
        write(MERGED_TABLE, _upsert_companies(existing, updates), "cnpj_basico")
    return store.read(MERGED_TABLE).selectExpr(
        *FIELDS,
        "remessa",
        f"""CASE WHEN remessa IS NULL OR replaced = struct({", ".join(FIELDS[1:])}) THEN 'unchanged'
                 WHEN replaced IS NULL THEN 'inserted'
                 ELSE 'updated' END AS outcome""",
    )


def _with_null_merge_metadata(companies: DataFrame) -> DataFrame:
    return companies.selectExpr(
        *FIELDS,
        "string(NULL) AS remessa",
        "bigint(NULL) AS linha_id",
        "NULL AS replaced",
    )


def _upsert_companies(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the latest record per company, with any superseded snapshot record in ``replaced``.

    Records retain their release and line ID, so an older release can never overwrite a newer one.
    """
    value_cols_sql = ", ".join(FIELDS[1:])
    return (
        existing.unionByName(updates, allowMissingColumns=True)
        .groupBy("cnpj_basico")
        .agg(
            F.expr(f"max(struct(remessa, linha_id, {value_cols_sql})) AS newest"),
            F.expr(
                f"max(IF(remessa IS NULL, struct({value_cols_sql}), replaced)) AS original"
            ),
        )
        .selectExpr(
            "cnpj_basico",
            *(f"newest.{name}" for name in (*FIELDS[1:], "remessa", "linha_id")),
            "IF(newest.remessa IS NULL, NULL, original) AS replaced",
        )
    )
