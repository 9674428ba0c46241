"""Spark session configuration."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

PLAN_DEFAULTS = {
    # Consecutive joins and aggregations reuse the same partitioning by company. By default, AQE
    # preserves it rather than split a skewed partition. This allows the extra shuffle, but only
    # when skew is detected at runtime.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer shuffled hash join to sort-merge join when all partitions of one side are below this.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}

_NEW_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Stages share most of their generated code, which exceeds the default cache of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, spark-submit provides it."""
    builder = SparkSession.builder.appName("garimpo")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**_NEW_SESSION_DEFAULTS, **(settings or {})}
    ).getOrCreate()


def apply_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> None:
    """Set each runtime config option that is not already set on the session."""
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently so small jobs do not leave the cluster idle.

    Waits for all actions to finish, then raises the first failure, if any.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
