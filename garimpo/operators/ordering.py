"""Row numbering, lag and lead over ordered groups of any size.

A standard window sends all rows of a key to one task. ``KeyedWindow`` instead range-partitions the
rows into evenly sized slices, evaluates the window within each slice, and carries one row across
each slice boundary.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from garimpo.sources.scratch import materialize

# Maximum rows per key that a single task can sort without becoming a straggler.
MAX_ROWS_PER_KEY = 100_000


def rank_summary(summary: DataFrame, order_by: str) -> DataFrame:
    """Add a 1-based ``posicao`` to a summary with a few rows per municipality or sector.

    The sort runs in a single task. Use ``number_rows`` for data that scales with the registry.
    """
    return summary.selectExpr(
        "*", f"row_number() OVER (ORDER BY {order_by}) AS posicao"
    )


def top_n_per_group(df: DataFrame, group_col: str, order_by: str, n: int) -> DataFrame:
    """Return the first ``n`` rows of each group, with their row number in ``posicao``.

    Spark applies the limit in each task before the shuffle, so large groups are not fully shuffled.
    """
    row_number_sql = (
        f"row_number() OVER (PARTITION BY {group_col} ORDER BY {order_by}) AS posicao"
    )
    return df.selectExpr("*", row_number_sql).where(f"posicao <= {n:d}")


def number_rows(
    df: DataFrame,
    order_by: Sequence[str],
    partition_by: Sequence[str] = (),
    output_col: str = "posicao",
) -> DataFrame:
    """Add a 1-based bigint row number, globally or per ``partition_by`` group, at any scale."""
    return (
        KeyedWindow.of(df, partition_by, order_by)
        .with_running_count("true", output_col)
        .rows()
    )


def shuffle_before_sort(df: DataFrame) -> DataFrame:
    """Shuffle an expensive input ahead of a sort or range partitioning, which reads it twice.

    Sampling the range bounds then rereads shuffle files instead of recomputing the upstream joins
    and rules.
    """
    return df.hint("rebalance")


def has_hot_key(df: DataFrame, key: str, max_rows: int = MAX_ROWS_PER_KEY) -> bool:
    """Return whether any value of ``key`` has too many rows for a standard window."""
    return not df.groupBy(key).count().where(f"count > {max_rows}").isEmpty()


@dataclass(frozen=True)
class KeyedWindow:
    """A skew-tolerant window per key, sorted ascending by SQL expressions with nulls first.

    The ordering must have no ties within a key. Negate a numeric expression to sort it descending.
    """

    frame: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    sliced: bool

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        *,
        sliced: bool = True,
    ) -> KeyedWindow:
        """Create a window over ``df``. Slicing can be disabled if ``has_hot_key`` rules out skew."""
        if sliced:
            partitioned = shuffle_before_sort(df).repartitionByRange(
                *map(F.expr, (*keys, *order_by))
            )
            # Range bounds are sampled, so materialize the slices to keep them stable across reads.
            df = materialize(
                partitioned.selectExpr("*", "spark_partition_id() AS _slice")
            )
        return cls(df, tuple(keys), tuple(order_by), sliced)

    def rows(self) -> DataFrame:
        """Return the DataFrame with the columns added so far."""
        return self.frame.drop("_slice")

    def where(self, condition: str) -> KeyedWindow:
        """Filter rows. Subsequent window operations only see the remaining rows."""
        return replace(self, frame=self.frame.where(condition))

    def with_previous(self, column: str, output_col: str) -> KeyedWindow:
        """Add the previous row's value of ``column``, or null for the first row of each key."""
        return self._with_neighbour(
            column, output_col, "lag", edge="max_by", receiver="lead"
        )

    def with_next(self, column: str, output_col: str) -> KeyedWindow:
        """Add the next row's value of ``column``, or null for the last row of each key."""
        return self._with_neighbour(
            column, output_col, "lead", edge="min_by", receiver="lag"
        )

    def with_running_count(self, condition: str, output_col: str) -> KeyedWindow:
        """Add a running count per key of rows matching ``condition``, including the current row."""
        local_count = (
            f"count_if({condition}) OVER ({self._window} ROWS UNBOUNDED PRECEDING)"
        )
        if not self.sliced:
            return self._adding(self.frame, local_count, output_col)
        # Only the last key of a slice can continue into the next slice.
        carryover = (
            self.frame.groupBy("_slice", *self.keys)
            .agg(F.expr(f"count_if({condition}) AS _count"))
            .groupBy("_slice")
            .agg(
                F.expr(
                    f"max(named_struct('key', {self._key}, 'value', _count)) AS tail"
                )
            )
            .selectExpr(
                "lead(_slice) OVER (ORDER BY _slice) AS _slice",
                """named_struct(
                    'key', tail.key,
                    'value', sum(tail.value) OVER (PARTITION BY tail.key ORDER BY _slice)
                ) AS _handed""",
            )
        )
        prior_count = f"IF(_handed.key = {self._key}, _handed.value, 0)"
        return self._adding(
            self._receiving(carryover), f"{local_count} + {prior_count}", output_col
        )

    def _with_neighbour(
        self, column: str, output_col: str, offset_func: str, edge: str, receiver: str
    ) -> KeyedWindow:
        if not self.sliced:
            return self._adding(
                self.frame, f"{offset_func}({column}) OVER ({self._window})", output_col
            )
        entry = f"named_struct('key', {self._key}, 'value', {column})"
        sort_key = f"struct({', '.join((*self.keys, *self.order))})"
        carryover = (
            self.frame.groupBy("_slice")
            .agg(F.expr(f"{edge}({entry}, {sort_key}) AS _handed"))
            .selectExpr(
                f"{receiver}(_slice) OVER (ORDER BY _slice) AS _slice", "_handed"
            )
        )
        local_entry = f"{offset_func}({entry}) OVER ({self._window})"
        adjacent_value = f"coalesce({local_entry}, IF(_handed.key = {self._key}, _handed, NULL)).value"
        return self._adding(self._receiving(carryover), adjacent_value, output_col)

    def _receiving(self, carryover: DataFrame) -> DataFrame:
        """Join the slice boundary values: one row per shuffle partition, so safe to broadcast."""
        return self.frame.join(F.broadcast(carryover), "_slice", "left")

    def _adding(self, df: DataFrame, expression: str, output_col: str) -> KeyedWindow:
        return replace(
            self, frame=df.withColumn(output_col, F.expr(expression)).drop("_handed")
        )

    @property
    def _key(self) -> str:
        return f"struct({', '.join(self.keys)})" if self.keys else "true"

    @property
    def _window(self) -> str:
        partition_cols = (*self.keys, "_slice") if self.sliced else self.keys
        return (
            f"PARTITION BY {', '.join(partition_cols)} ORDER BY {', '.join(self.order)}"
        )
