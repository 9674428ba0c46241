"""Key salting for join skew that adaptive query execution (AQE) cannot detect.

AQE detects skew from shuffle size in bytes. Duplicate rows compress to almost nothing, so a third
of a table can end up in a single task undetected. When duplicates must be preserved rather than
aggregated before the join, hot keys are detected by row count instead.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from garimpo.functions.sql import is_in

# Approximate row count at which a key is considered hot.
HOT_ROWS = 50_000

# The sampling fraction is chosen so that a key with HOT_ROWS rows appears about this many times.
_HOT_KEY_SAMPLE_COUNT = 25
# Only the most frequent keys are salted; any other key then holds under 0.1% of the rows.
_MAX_SALTED_KEYS = 1_000


@dataclass(frozen=True)
class Salt:
    """Salts both sides of a join on their hot keys. Without hot keys, the inputs are unchanged.

    Each side distributes the rows of its own hot keys across the salt values, and replicates its
    rows for the other side's hot keys to every salt value. Each matching pair of rows therefore
    still joins exactly once.
    """

    key: str
    hot_left: frozenset[str] = frozenset()
    hot_right: frozenset[str] = frozenset()

    @classmethod
    def sampled(cls, left: DataFrame, right: DataFrame, key: str) -> Salt:
        """Detect hot keys by sampling both sides. Sampling affects the plan, never the result."""
        join_keys = left.selectExpr(key, "1 AS lean").union(right.selectExpr(key, "-1"))
        hot_keys = (
            join_keys.sample(min(1.0, _HOT_KEY_SAMPLE_COUNT / HOT_ROWS), seed=0)
            .groupBy(key)
            .agg(
                F.expr("count(*) AS sightings"), F.expr("sum(lean) > 0 AS mostly_left")
            )
            .where(f"sightings >= {min(_HOT_KEY_SAMPLE_COUNT, HOT_ROWS)}")
            .sort(F.desc("sightings"))
            .take(_MAX_SALTED_KEYS)
        )
        return cls(
            key,
            frozenset(row[key] for row in hot_keys if row.mostly_left),
            frozenset(row[key] for row in hot_keys if not row.mostly_left),
        )

    @property
    def on(self) -> list[str]:
        """The columns to join on."""
        return [self.key, "_salt"] if self.hot_left or self.hot_right else [self.key]

    def left(self, df: DataFrame) -> DataFrame:
        """Salt the left side of the join."""
        return self._salted(df, dealt=self.hot_left, repeated=self.hot_right)

    def right(self, df: DataFrame) -> DataFrame:
        """Salt the right side of the join."""
        return self._salted(df, dealt=self.hot_right, repeated=self.hot_left)

    def summary(self, df: DataFrame) -> DataFrame:
        """Salt a DataFrame with one row per key so it can be joined to the salted join's output."""
        return self._salted(
            df, dealt=frozenset(), repeated=self.hot_left | self.hot_right
        )

    def _salted(
        self, df: DataFrame, dealt: frozenset, repeated: frozenset
    ) -> DataFrame:
        if not dealt and not repeated:
            return df
        # Use several salts per shuffle partition to even out hash collisions.
        num_salts = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        salts = f"""CASE WHEN {is_in(self.key, sorted(dealt))} THEN array(_split)
                         WHEN {is_in(self.key, sorted(repeated))} THEN sequence(0, {num_salts - 1})
                         ELSE array(0) END"""
        # Duplicate rows differ only in their input partition. Unlike a random salt, the partition
        # ID is stable across task retries.
        with_split = df.selectExpr("*", f"spark_partition_id() % {num_salts} AS _split")
        return with_split.selectExpr("* EXCEPT (_split)", f"explode({salts}) AS _salt")
