"""A Parquet table store with atomic multi-table commits.

Overwriting a Parquet folder deletes the old data before the new data exists, and cannot span
multiple tables. Instead, every write goes to a new folder, and a single journal entry then
publishes all tables and records the committed batch. A job that fails midway leaves the previous
version readable and is safe to retry.

Small batches do not rewrite a large table. Their rows go to a separate delta folder and supersede
earlier rows at read time (merge-on-read) or during compaction.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from garimpo.errors import MissingInputError
from garimpo.functions.sql import literal, quoted
from garimpo.operators.keyed import broadcast_if_small, join_aggregate
from garimpo.sources.files import Location
from garimpo.sources.journal import Journal

# Tables that accumulate more folders than this are compacted into one.
MAX_FOLDERS = 100

# Maximum keys to push down as a scan filter. Larger sets would bloat the plan, so they use a join.
MAX_LISTED_KEYS = 500

# Parquet keeps min/max statistics per page, so a key lookup only needs to read this many rows.
_INDEXED_PAGE_ROWS = 1_000

_UPSERT_SQL = """
    SELECT {columns} FROM {base} AS base ANTI JOIN {deltas} AS deltas USING ({key})
    UNION ALL
    SELECT {columns}
    FROM (SELECT *, rank() OVER (PARTITION BY {key} ORDER BY _delta DESC) AS _age FROM {deltas})
    WHERE _age = 1 AND NOT _removed"""


class BatchId(NamedTuple):
    """Identifies an input batch: a one-off name, or a stream and its increasing batch number."""

    source: str
    number: int = 0


class StoreSnapshot:
    """A consistent view of a store's tables."""

    def __init__(self, root: Location, manifest: dict[str, dict]):
        self.root = root
        self.manifest = dict(manifest)

    def __contains__(self, name: str) -> bool:
        return name in self.manifest

    def folders(self, name: str) -> list[str]:
        """Return a table's Parquet folder paths, for tools that read them directly."""
        if name not in self:
            raise MissingInputError(
                f"Table {name} is missing from the store at {self.root}"
            )
        return [(self.root / folder).path for folder in self.manifest[name]["folders"]]

    def is_intact(self, name: str) -> bool:
        """Return whether the table and its folders exist, with at least the recorded byte count."""
        if name not in self:
            return False
        folders = [self.root / folder for folder in self.manifest[name]["folders"]]
        if not all(folder.exists() for folder in folders):
            return False
        return sum(folder.size() for folder in folders) >= self.manifest[name].get(
            "bytes", 0
        )

    def fingerprint(self, name: str) -> list[str] | None:
        """Return per-folder fingerprints to detect file changes, or None if not intact."""
        if not self.is_intact(name):
            return None
        return [
            Location(self.root.spark, path).fingerprint() for path in self.folders(name)
        ]

    def read(self, name: str) -> DataFrame:
        """Read a table, merging any deltas."""
        return self._read(name, lambda df: df)

    def read_matching(self, name: str, lookup_df: DataFrame) -> DataFrame:
        """Read the rows of an indexed table whose index column value appears in ``lookup_df``."""
        column = self.manifest[name]["index"]
        keys_df = lookup_df.select(column).distinct()
        if len(key_rows := keys_df.take(MAX_LISTED_KEYS + 1)) <= MAX_LISTED_KEYS:
            condition = _build_balanced_or(
                [f"{quoted(column)} = {literal(key)}" for (key,) in key_rows]
            )
            return self._read(name, lambda df: df.where(condition))
        keys_df = broadcast_if_small(keys_df, lookup_df.count())
        return self._read(
            name, lambda df: join_aggregate(df, keys_df, column, "semi")[df.columns]
        )

    def read_with(self, name: str, df: DataFrame) -> DataFrame:
        """Return the union of the table and ``df``, or just ``df`` if the table does not exist."""
        return self.read(name).unionByName(df) if name in self else df

    def _read(
        self, name: str, filter_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        spark, (base_path, *delta_paths) = self.root.spark, self.folders(name)
        schema = StructType.fromJson(self.manifest[name]["schema"])
        if "key" not in self.manifest[name]:
            return filter_fn(spark.read.schema(schema).parquet(base_path, *delta_paths))
        base_df = filter_fn(spark.read.schema(schema).parquet(base_path))
        schema = schema.add("_removed", "boolean").add("_delta", "integer")
        deltas_df = filter_fn(spark.read.schema(schema).parquet(*delta_paths))
        return spark.sql(
            self._upserted(name, "{base}", "{deltas}"), base=base_df, deltas=deltas_df
        )

    def _select(self, name: str) -> str:
        """Build a query equivalent to ``read`` that any SQL client can run."""
        base_query, *delta_queries = (
            f"SELECT * FROM parquet.{quoted(path)}" for path in self.folders(name)
        )
        if "key" not in self.manifest[name]:
            return " UNION ALL ".join([base_query, *delta_queries])
        return self._upserted(
            name, f"({base_query})", f"({' UNION ALL '.join(delta_queries)})"
        )

    def _upserted(self, name: str, base: str, deltas: str) -> str:
        metadata = self.manifest[name]
        columns = ", ".join(
            quoted(field["name"]) for field in metadata["schema"]["fields"]
        )
        return _UPSERT_SQL.format(
            columns=columns, key=quoted(metadata["key"]), base=base, deltas=deltas
        )


class Commit(StoreSnapshot):
    """A snapshot with pending writes, which other readers cannot see until the commit completes."""

    def replace(self, name: str, df: DataFrame, index: str | None = None) -> DataFrame:
        """Overwrite a table with ``df`` and return the rows read back from storage.

        If ``index`` is set, rows are range-partitioned and sorted by it for ``read_matching``.
        """
        metadata = {"schema": df.schema.jsonValue(), "index": index, "folders": []}
        return self._write(
            name, df.repartitionByRange(index) if index else df, metadata
        )

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append ``df`` to a table and return only the new rows, read back from storage."""
        if name not in self:
            return self.replace(name, df)
        return self._write(name, df, self.manifest[name])

    def upsert(
        self, name: str, df: DataFrame, key: str, removed: str = "false"
    ) -> None:
        """Upsert ``df`` into a table on the unique ``key``.

        Rows matching the SQL condition ``removed`` are tombstones that delete the existing row.
        """
        metadata = self.manifest[name]
        delta_df = df.select(
            *(field["name"] for field in metadata["schema"]["fields"]),
            F.expr(removed).alias("_removed"),
            F.lit(len(metadata["folders"])).alias("_delta"),
        )
        self._write(name, delta_df, metadata | {"key": key})

    def _write(self, name: str, df: DataFrame, metadata: dict) -> DataFrame:
        folder = f"{name}/{uuid.uuid4().hex}"
        target, writer = self.root / folder, df.write
        if index := metadata.get("index"):
            writer = df.sortWithinPartitions(index).write
            writer.option("parquet.page.row.count.limit", _INDEXED_PAGE_ROWS)
        writer.parquet(target.path)
        size = metadata.get("bytes", 0) + target.size()
        self.manifest[name] = metadata | {
            "folders": [*metadata["folders"], folder],
            "bytes": size,
        }
        return self.root.spark.read.schema(df.schema).parquet(target.path)


class TableStore(StoreSnapshot):
    """The committed tables under ``root``."""

    def __init__(self, root: Location):
        self._journal = Journal(root / "_commits")
        super().__init__(root, self._journal.state.get("tables", {}))

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._journal.number

    @property
    def deliveries(self) -> dict[str, int]:
        """The highest committed batch number for each source."""
        return self._journal.state.get("deliveries", {})

    def includes(self, batch_id: BatchId) -> bool:
        """Return whether ``batch_id`` has already been committed."""
        return self.deliveries.get(batch_id.source, -1) >= batch_id.number

    @contextmanager
    def commit(self, batch_id: BatchId | None = None) -> Iterator[Commit]:
        """Atomically commit all writes in the ``with`` block if it exits without an error."""
        pending = Commit(self.root, self.manifest)
        yield pending
        batch_numbers = self.deliveries | (
            {batch_id.source: batch_id.number} if batch_id else {}
        )
        self._record(deliveries=batch_numbers, tables=pending.manifest)
        for name in self.manifest:
            if len(self.manifest[name]["folders"]) > MAX_FOLDERS:
                self._compact(name)

    def create_views(self, database: str) -> None:
        """Register the tables as SQL views in a catalog database, refreshed on every commit."""
        self._record(
            databases=sorted({database, *self._journal.state.get("databases", [])})
        )

    def unused_folders(self) -> list[str]:
        """List superseded and orphaned folders for a retention job to delete while no writer runs.

        The store never deletes data itself, because readers may still be using an earlier version.
        """
        return [
            (self.root / name / folder).path
            for name, metadata in self.manifest.items()
            for folder in (self.root / name).children()
            if f"{name}/{folder}" not in metadata["folders"]
        ]

    def _record(self, **updates: object) -> None:
        self._journal.record(self._journal.state | updates)
        self.manifest = self._journal.state.get("tables", {})
        for database in map(quoted, self._journal.state.get("databases", [])):
            self.root.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
            for name in self.manifest:
                view = f"{database}.{quoted(name)}"
                self.root.spark.sql(
                    f"CREATE OR REPLACE VIEW {view} AS {self._select(name)}"
                )

    def _compact(self, name: str) -> None:
        index = self.manifest[name].get("index")
        with self.commit() as commit:
            commit.replace(name, self.read(name).hint("rebalance"), index)


def _build_balanced_or(conditions: Sequence[str]) -> str:
    """Build a balanced OR tree, since Parquet pushdown reduces a long IN list to its min/max."""
    if len(conditions) <= 1:
        return conditions[0] if conditions else "false"
    mid = len(conditions) // 2
    return f"({_build_balanced_or(conditions[:mid])} OR {_build_balanced_or(conditions[mid:])})"
