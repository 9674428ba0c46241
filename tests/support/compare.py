"""Compare Spark results with expected rows and with the jobs' SQL specifications."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

from garimpo import specifications
from tests.support.tables import SCHEMAS


def query(data_dir: Path, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            table_path = data_dir / f"{name}.parquet"
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.sql(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def query_duckdb(data_dir: Path, sql: str) -> list[dict]:
    """Run a DuckDB query and return its rows as dicts keyed by column name."""
    columns, rows = query(data_dir, sql)
    return [dict(zip(columns, row, strict=True)) for row in rows]


def run_reference_query(data_dir: Path, name: str) -> list[dict]:
    """Run the SQL specification ``name`` and return its rows."""
    return query_duckdb(data_dir, specifications.sql(name))


def compute_profile_coordinates(company: dict) -> tuple[float, float, float]:
    """Compute a scored company's log-scaled capital, age and partner count without Spark."""
    return (
        math.log10(1 + max(company["capital_social"], 0)),
        math.log2(1 + max(company["anos_operacao"] or 0, 0)),
        math.log2(1 + company["qtd_socios"]),
    )


def assert_matches_reference(actual_df: DataFrame, data_dir: Path, name: str) -> None:
    columns, expected = query(data_dir, specifications.sql(name))
    assert actual_df.columns == columns
    assert_same_rows(actual_df.collect(), expected)


def assert_same_rows(
    actual: Iterable[Sequence], expected: Iterable[Sequence], tolerance: float = 1e-12
) -> None:
    """Assert rows match in any order, counting duplicates; floats use a relative ``tolerance``."""
    actual = _normalize_rows(actual)
    expected = _normalize_rows(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected, strict=True):
        if actual_row != expected_row:
            assert actual_row == [
                (
                    pytest.approx(value, rel=tolerance)
                    if isinstance(value, float)
                    else value
                )
                for value in expected_row
            ]


@contextmanager
def settings(spark: SparkSession, options: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark runtime configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in options}
    for key, value in options.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _normalize_rows(rows: Iterable[Sequence]) -> list[list]:
    normalized = [
        [
            f"{value.timestamp():.6f}" if isinstance(value, datetime) else value
            for value in row
        ]
        for row in rows
    ]
    return sorted(
        normalized,
        key=lambda row: [f"{v:.8e}" if isinstance(v, float) else repr(v) for v in row],
    )
