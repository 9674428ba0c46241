"""Helpers for reading corpus tables, setting Spark defaults and filtering documents by key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from garimpo.errors import MissingInputError
from garimpo.operators.keyed import broadcast_if_small
from garimpo.session import apply_defaults
from garimpo.sources.files import Location, PathLike

_SPARK_CONF_DEFAULTS = {
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Keep Arrow batches small: each one sent to Python has several copies in off-heap memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    # Otherwise Spark caches up to 250 MB of file listings for scratch tables, even deleted ones.
    "spark.sql.hive.filesourcePartitionFileCacheSize": "0",
}


def tune_session(spark: SparkSession) -> None:
    """Apply the Spark defaults that the operators rely on, without overriding user settings."""
    apply_defaults(spark, _SPARK_CONF_DEFAULTS)


def read_table(spark: SparkSession, data_dir: PathLike, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<name>.parquet`` from ``data_dir``."""
    location = Location(spark, data_dir) / f"{name}.parquet"
    if not location.exists():
        raise MissingInputError(f"There is no table {location}")
    return spark.read.parquet(location.path)


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text_hash`` and ``text``. The hash disambiguates duplicate ids."""
    return documents.selectExpr(
        "bigint(doc_id) AS doc_id", "xxhash64(text) AS text_hash", "text"
    )


def semi_join_keys(documents: DataFrame, keys: DataFrame) -> DataFrame:
    """Keep documents whose ``doc_id`` and ``text_hash`` appear in the materialized ``keys``."""
    return _filter_by_keys(documents, keys, "semi")


def anti_join_keys(documents: DataFrame, keys: DataFrame) -> DataFrame:
    """Drop documents whose ``doc_id`` and ``text_hash`` appear in the materialized ``keys``."""
    return _filter_by_keys(documents, keys, "anti")


def _filter_by_keys(documents: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    keys = keys.selectExpr("doc_id AS listed_id", "text_hash AS listed_hash")
    join_condition = documents["doc_id"].eqNullSafe(keys["listed_id"]) & (
        F.xxhash64(documents["text"]) == keys["listed_hash"]
    )
    return documents.join(broadcast_if_small(keys, keys.count()), join_condition, how)
