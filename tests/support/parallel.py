"""Run independent jobs concurrently, since a single job on small tables barely uses one core."""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

from pyspark.sql import Row, SparkSession

from garimpo.catalog import JOBS


class CollectedResult:
    """Collected job output, exposing the subset of the DataFrame API that the comparisons use."""

    def __init__(self, spark: SparkSession, name: str, data_dir: Path):
        result_df = JOBS[name](spark, data_dir)
        self.columns = result_df.columns
        self._rows = result_df.collect()

    def collect(self) -> list[Row]:
        return self._rows


class JobResults:
    """Results keyed by job name and data directory. A failed job's error is raised on access."""

    def __init__(self, spark: SparkSession, cases: Iterable[tuple[str, Path]]):
        with ThreadPoolExecutor(6) as pool:
            self._runs = {
                case: pool.submit(CollectedResult, spark, *case) for case in cases
            }

    def __getitem__(self, case: tuple[str, Path]) -> CollectedResult:
        return self._runs[case].result()
