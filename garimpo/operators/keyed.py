"""Skew-tolerant joins and aggregations by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from garimpo.functions.sql import quoted

# A hash table of this many narrow rows, such as keys, takes roughly 100 MB on each executor.
MAX_BROADCAST_ROWS = 1_000_000

_UNLIMITED_PARTITIONS = 2**31 - 1


def broadcast_if_small(df: DataFrame, row_count_bound: int) -> DataFrame:
    """Broadcast a narrow DataFrame if its row count bound is small enough; else let Spark decide."""
    return F.broadcast(df) if row_count_bound <= MAX_BROADCAST_ROWS else df


def join_aggregate(
    df: DataFrame, summary: DataFrame, on: str | list[str], how: str = "left"
) -> DataFrame:
    """Join ``df``, which may have hot keys, to an aggregate grouped by the join key.

    Spark broadcasts the summary if its runtime size is small. Otherwise adaptive query execution
    (AQE) splits skewed partitions across tasks, but only if both sides come directly from a
    shuffle, and an aggregate normally reuses its own partitioning for the join. A no-op
    ``coalesce`` hides that partitioning from the planner, at the cost of one more shuffle of the
    aggregated side.
    """
    return df.join(summary.coalesce(_UNLIMITED_PARTITIONS), on, how)


def join_labels_to_summary(labels: DataFrame, summary: DataFrame) -> DataFrame:
    """Left join a report's fixed labels to ``summary``, leaving nulls for unmatched labels.

    The join key is the first column of ``labels``. The summary is grouped by that key, so it has at
    most one row per label and is safe to broadcast.
    """
    return labels.join(F.broadcast(summary), labels.columns[0], "left")


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key, ordered by the SQL expressions in ``order_by``, nulls first."""
    return _select_one_per_key(df, keys, order_by, "min_by")


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key, ordered by the SQL expressions in ``order_by``, nulls first."""
    return _select_one_per_key(df, keys, order_by, "max_by")


def _select_one_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_func: str
) -> DataFrame:
    """Deduplicate with an aggregate, not a window, so each task shuffles at most one row per key."""
    value_cols = ", ".join(quoted(name) for name in df.columns if name not in keys)
    selected_row = F.expr(
        f"{agg_func}(struct({value_cols}), struct({', '.join(order_by)})) AS winner"
    )
    columns = [
        quoted(name) if name in keys else f"winner.{quoted(name)}"
        for name in df.columns
    ]
    return df.groupBy(*keys).agg(selected_row).selectExpr(*columns)
