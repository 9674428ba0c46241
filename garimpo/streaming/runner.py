"""Read tables as streams and run streaming queries with exactly-once writes."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from garimpo.errors import MissingInputError
from garimpo.session import apply_defaults
from garimpo.sources.files import PathLike
from garimpo.sources.registry import Registry
from garimpo.sources.schemas import Table
from garimpo.sources.scratch import resolve_output_folder
from garimpo.sources.store import Commit, BatchId, TableStore

# Session setting that caps the micro-batch size, which also limits the work a hot key can cause.
BATCH_BYTES_SETTING = "spark.garimpo.streaming.maxBytesPerTrigger"
_DEFAULT_BATCH_BYTES = 8 * 2**30

# Session setting for the trigger interval, e.g. "1 minute". If set, jobs keep polling for new files.
INTERVAL_SETTING = "spark.garimpo.streaming.interval"

_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_table_stream(registry: Registry, table: Table) -> DataFrame:
    """Read a table as a Parquet file stream using its declared schema."""
    location = registry.locate(table)
    # The file source only accepts directories or globs, so wrap a single file name in a glob.
    source = (
        registry.folder / f"{{{table.name}}}.parquet"
        if location.is_file()
        else location
    )
    batch_bytes = registry.spark.conf.get(
        BATCH_BYTES_SETTING, str(_DEFAULT_BATCH_BYTES)
    )
    reader = registry.spark.readStream.schema(table.schema)
    return reader.option("maxBytesPerTrigger", batch_bytes).parquet(source.path)


def once_per_id(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream on the integer column ``key``.

    Streaming deduplication shuffles every duplicate to the task that holds the key's state.
    Duplicates within each Arrow batch are dropped first, so that a heavily redelivered row cannot
    overload that task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch[key], return_index=True)[1])

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates([key])


class StreamJob:
    """Manages the table store and checkpoint of a streaming job."""

    def __init__(self, spark: SparkSession, out_dir: PathLike | None, name: str):
        self._spark, self._name = spark, name
        job_dir = resolve_output_folder(spark, out_dir, "stream") / name
        self._checkpoint = job_dir / "_checkpoint"
        self.store = TableStore(job_dir)
        if self.store.deliveries and not self._checkpoint.exists():
            raise MissingInputError(
                f"The tables at {job_dir} have lost their checkpoint; start again in a new folder"
            )

    def catch_up(
        self,
        stream: DataFrame,
        write_batch: Callable[[DataFrame, Commit], object],
        output_mode: str = "append",
    ) -> TableStore:
        """Process all available input and return the table store.

        Each batch's writes are committed atomically with its batch ID. A batch that Spark replays
        after a restart is skipped if it was already committed, and written in full otherwise.
        """

        def commit_batch(batch: DataFrame, batch_number: int) -> None:
            batch_id = BatchId(self._name, batch_number)
            if self.store.includes(batch_id):
                # Force evaluation: stateful operators only save their state if the batch is computed.
                batch.write.format("noop").mode("append").save()
                return
            with self.store.commit(batch_id) as commit:
                write_batch(batch, commit)

        apply_defaults(self._spark, _STATE_STORE_DEFAULTS)
        interval = self._spark.conf.get(INTERVAL_SETTING, None)
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        query = (
            stream.writeStream.outputMode(output_mode)
            .foreachBatch(commit_batch)
            .option("checkpointLocation", self._checkpoint.path)
            .trigger(**trigger)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()
        if not self.store.deliveries:
            # No input has arrived yet; write an empty batch so the tables exist for readers.
            with self.store.commit() as commit:
                write_batch(self._spark.createDataFrame([], stream.schema), commit)
        return self.store
