"""Fixed-size sketches of an entire table, suitable for broadcasting."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from garimpo.llm.batches import Batches

_NUM_BLOCKS = 256
_BLOCK_SCHEMA = "block long, cells binary"


def aggregate_vector(
    df: DataFrame,
    update: Callable[[np.ndarray, Batches], None],
    size: int,
    dtype: type,
    merge: np.ufunc,
) -> np.ndarray:
    """Apply ``update`` to a zeroed vector per partition, then ``merge`` the vectors element-wise.

    Partial vectors are merged in blocks on the executors, so the driver collects only one vector.
    """

    # Emit one block at a time: as a single batch, the vector would be copied three times on output.
    def serialize_blocks(blocks: Iterable[tuple[int, np.ndarray]]) -> Batches:
        for block_id, block in blocks:
            if block.any():
                yield pa.record_batch({"block": [block_id], "cells": [block.tobytes()]})

    def aggregate_partition(batches: Batches) -> Batches:
        if (first_batch := next(batches, None)) is not None:
            vector = np.zeros(size, dtype)
            update(vector, chain([first_batch], batches))
            yield from serialize_blocks(enumerate(np.array_split(vector, _NUM_BLOCKS)))

    def merge_blocks(batches: Batches) -> Batches:
        totals = {}
        for batch in batches:
            for block_id, block_bytes in zip(
                batch["block"].to_pylist(), batch["cells"]
            ):
                block = np.frombuffer(block_bytes.as_py(), dtype)
                totals[block_id] = (
                    merge(totals[block_id], block) if block_id in totals else block
                )
        yield from serialize_blocks(totals.items())

    partial_blocks = df.mapInArrow(aggregate_partition, _BLOCK_SCHEMA).repartition(
        "block"
    )
    vector = np.zeros(size, dtype)
    blocks = np.array_split(vector, _NUM_BLOCKS)
    for block_id, block_bytes in partial_blocks.mapInArrow(
        merge_blocks, _BLOCK_SCHEMA
    ).collect():
        blocks[block_id][:] = np.frombuffer(block_bytes, dtype)
    return vector


class BloomFilter:
    """A broadcast Bloom filter over a materialized single-column table of 64-bit hashes.

    It has no false negatives. Its size is capped at ``max_bits``, beyond which the false positive
    rate increases.
    """

    _BITS_PER_HASH = 32
    _PROBES = 4

    def __init__(self, hashes: DataFrame, max_bits: int = 1 << 28):
        self._size = num_bits = min(
            max(self._BITS_PER_HASH * hashes.count(), 1 << 22), max_bits
        )
        num_probes = self._PROBES
        locate_bits = self._place

        def set_bits(bitmap: np.ndarray, batches: Batches) -> None:
            for batch in batches:
                values = batch.column(0).to_numpy().view(np.uint64)
                for probe in range(num_probes):
                    np.bitwise_or.at(bitmap, *locate_bits(values, probe, num_bits))

        bitmap = aggregate_vector(
            hashes, set_bits, num_bits // 8 + 1, np.uint8, np.bitwise_or
        )
        self._cells = hashes.sparkSession.sparkContext.broadcast(bitmap)

    def passing(self, values: np.ndarray) -> np.ndarray:
        """Return the ascending indices of the unsigned ``values`` that may be in the table."""
        byte_indices, bit_masks = self._place(values, 0, self._size)
        candidate_indices = np.flatnonzero(self._cells.value[byte_indices] & bit_masks)
        for probe in range(1, self._PROBES):
            byte_indices, bit_masks = self._place(
                values[candidate_indices], probe, self._size
            )
            candidate_indices = candidate_indices[
                self._cells.value[byte_indices] & bit_masks > 0
            ]
        return candidate_indices

    def close(self) -> None:
        """Destroy the broadcast filter. Call only once no query plan still needs it."""
        self._cells.destroy()

    @staticmethod
    def _place(
        values: np.ndarray, probe: int, num_bits: int
    ) -> tuple[np.ndarray, np.ndarray]:
        probe_hashes = (values + probe * (values >> 32)) & 0xFFFFFFFF
        bit_indices = (probe_hashes * num_bits >> 32).view(np.int64)
        return bit_indices >> 3, 1 << (bit_indices & 7).astype(np.uint8)
