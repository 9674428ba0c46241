"""Scratch storage shared by all executors, for intermediate results and default outputs.

Data materialized here has its lineage truncated and survives executor loss.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from garimpo.errors import ConfigurationError
from garimpo.sources.files import Location, PathLike

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def new_scratch_folder(spark: SparkSession, prefix: str) -> Location:
    """Return a unique path under the shared folder configured in ``spark.checkpoint.dir``."""
    return Location(spark, _get_shared_folder(spark)) / f"{prefix}-{uuid.uuid4().hex}"


def resolve_output_folder(
    spark: SparkSession, out_dir: PathLike | None, prefix: str
) -> Location:
    """Return the location of ``out_dir``, or a new scratch folder if it is None."""
    return (
        new_scratch_folder(spark, prefix)
        if out_dir is None
        else Location(spark, out_dir)
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read it back, avoiding recomputation.

    Use for large results: it enables column pruning and gives Spark size statistics to plan joins.
    """
    return _materialize_to_parquet(new_scratch_folder(rows.sparkSession, "table"), rows)


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` for a ``with`` block and delete the scratch folder on exit."""
    folder = new_scratch_folder(rows.sparkSession, "table")
    try:
        yield _materialize_to_parquet(folder, rows)
    finally:
        _delete_folder(folder)


class IterationCheckpoint:
    """Checkpoints the state of an iterative job to Parquet, retaining only the latest iteration."""

    def __init__(self) -> None:
        self._folder: Location | None = None

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` before deleting the previous checkpoint, which it may depend on."""
        previous, self._folder = self._folder, new_scratch_folder(
            rows.sparkSession, "table"
        )
        materialized_df = _materialize_to_parquet(self._folder, rows)
        if previous:
            _delete_folder(previous)
        return materialized_df

    def close(self) -> None:
        """Delete the latest checkpoint. Call only once it will no longer be read."""
        if self._folder:
            _delete_folder(self._folder)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to a reliable checkpoint in scratch storage.

    Use for summaries and iterations: it has less overhead than a table, but no size statistics.
    """
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(_get_shared_folder(rows.sparkSession))
    return rows.checkpoint()


def materialize_with_metric(
    materialize_fn: Callable[[DataFrame], DataFrame],
    rows: DataFrame,
    metric_expr: str = "count(*)",
) -> tuple[DataFrame, Any]:
    """Apply ``materialize_fn`` to ``rows`` and return the result with a SQL aggregate over it."""
    materialized_df = materialize_fn(rows)
    return materialized_df, materialized_df.selectExpr(metric_expr).collect()[0][0]


def _materialize_to_parquet(folder: Location, rows: DataFrame) -> DataFrame:
    rows.write.parquet(folder.path)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)


def _delete_folder(folder: Location) -> None:
    folder.file_system.delete(folder.hadoop_path, True)


def _get_shared_folder(spark: SparkSession) -> str:
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not spark.sparkContext.master.startswith("local"):
        raise ConfigurationError(
            f"Set {SHARED_FOLDER_SETTING} to a folder all executors can reach"
        )
    return _get_local_temp_folder().name


@cache
def _get_local_temp_folder() -> tempfile.TemporaryDirectory:
    """Return the local-mode fallback for the shared folder, which is deleted on process exit."""
    return tempfile.TemporaryDirectory(prefix="garimpo-", ignore_cleanup_errors=True)
