"""Vectorized helpers for processing Arrow batches of text within a task."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

Batches = Iterator[pa.RecordBatch]

# Bytes of text that a task processes at once. Intermediate arrays are tens of times larger.
SLICE_BYTES = 1 << 20


def split_batches(batches: Iterable[pa.RecordBatch], column: str = "text") -> Batches:
    """Split batches on row boundaries into non-empty slices of about ``SLICE_BYTES`` of text."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        boundaries = (
            np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES)) + 1
        )
        for start, end in pairwise([0, *boundaries.tolist(), len(batch)]):
            if end > start:
                yield batch.slice(start, end - start)
    # Python workers are reused across tasks and would otherwise hold Arrow memory while idle.
    pa.default_memory_pool().release_unused()


def rows_to_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """Convert tuples in ``schema`` field order to a record batch."""
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert sizes of contiguous segments to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def hash_words(
    texts: pa.Array, normalize: Callable[[pa.Array], pa.Array]
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of 64-bit word hashes and each text's offsets into it.

    Texts are split on ASCII whitespace. Each distinct word is normalized and hashed only once, and
    dropped if it is empty after normalization. A null text has no words.
    """
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    words = word_lists.flatten().dictionary_encode()
    vocab = normalize(words.dictionary).cast(pa.large_binary())
    hashes = np.fromiter(
        map(xxh3_64_intdigest, vocab.to_numpy(False)), np.uint64, len(vocab)
    )
    indices = words.indices.to_numpy()
    is_nonempty = (pc.binary_length(vocab).to_numpy() > 0)[indices]
    return (
        hashes[indices[is_nonempty]],
        sizes_to_offsets(is_nonempty)[word_lists.offsets.to_numpy()],
    )


def hash_windows(word_hashes: np.ndarray, offsets: Iterable[int]) -> np.ndarray:
    """Hash the words at the given ``offsets`` within each complete sliding window."""
    offsets = list(offsets)
    n_windows = max(len(word_hashes) - offsets[-1], 0)
    hashes = np.full(
        n_windows, sum(1 << offset for offset in offsets) % 2**64, np.uint64
    )
    for offset in offsets:
        hashes ^= word_hashes[offset : offset + n_windows]
        # 2**64 divided by the golden ratio: an odd multiplier that mixes each bit into higher bits.
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(32)
    return hashes
