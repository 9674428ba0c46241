"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from garimpo.specifications import sql

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Ünïcödé 漢字 🙂 a\u00a0b a\u2003b \u0085 İ K",
    "\ufeffleading mark\x00 and a zero",
    "it's  two   spaces \n\n \nand <|endoftext|> too ",
]


def frame(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table).repartition(3)


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return frame(spark, enumerate(texts), "doc_id long, text string")


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's internal or output columns."""
    return df.withColumns({name: F.lit("extra") for name in names})


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghij", k=rng.randint(3, 8))) for _ in range(n_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def stored(data_dir: Path, table: str) -> list[dict]:
    return pq.read_table(data_dir / f"{table}.parquet").to_pylist()


def run_reference_query(data_dir: Path, table: str, query_name: str) -> list[tuple]:
    """Run the single-table SQL query ``query_name`` in DuckDB and return its rows."""
    with duckdb.connect() as connection:
        connection.register(table, pq.read_table(data_dir / f"{table}.parquet"))
        return connection.sql(sql(query_name)).fetchall()


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
