"""Batched byte-level BPE encoding that produces the same token ids as the `tokenizers` library.

A byte-level BPE tokenizer splits text into pre-tokens and never merges across them. A space or line
feed before a visible character always starts a pre-token, regardless of context. Texts can be split
at these boundaries, so each distinct fragment is encoded once per worker, not once per occurrence.
"""

from __future__ import annotations

import json
import os
from array import array
from functools import partial
from pathlib import Path
from string import ascii_letters, digits, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from garimpo.errors import ConfigurationError
from garimpo.llm.batches import sizes_to_offsets
from garimpo.sources.files import PathLike

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_FILE = "byte_bpe_50k.json"

# Per-worker cache limit for short fragments, about 15 MB in Arrow arrays. On overflow, the newer
# half is evicted, because the older half contains the most common fragments.
_MAX_REMEMBERED = 340_000
_MAX_CACHED_BYTES = 48
_RUN_WORDS = 100

# UTF-8 lead bytes of all non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


class Encoder:
    """A BPE encoder whose tokenizer file is read on the driver and broadcast to executors.

    ``path`` defaults to ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``. No special tokens are added,
    and special token strings in the input are encoded as ordinary text.
    """

    def __init__(self, spark: SparkSession, path: PathLike | None = None):
        if path is None and TOKENIZER_DIR_ENV_VAR not in os.environ:
            raise ConfigurationError(
                f"Name a tokenizer file, or set {TOKENIZER_DIR_ENV_VAR}"
            )
        path = Path(path or Path(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_FILE))
        config_json = path.read_text(encoding="utf-8")
        config = json.loads(config_json)
        pre_tokenizer = config["pre_tokenizer"] or {}
        if (
            pre_tokenizer.get("type") != "ByteLevel"
            or pre_tokenizer["add_prefix_space"]
            or not pre_tokenizer.get("use_regex", True)
            or any(config[step] for step in ("normalizer", "truncation", "padding"))
            or not config["model"]["vocab"].keys() >= set(ByteLevel.alphabet())
            or not all(token["special"] for token in config["added_tokens"])
        ):
            raise ConfigurationError(f"{path} is not a plain byte-level BPE tokenizer")
        added_token_ids = [token["id"] for token in config["added_tokens"]]
        self.vocabulary_size = (
            max([*config["model"]["vocab"].values(), *added_token_ids]) + 1
        )
        # Workers reuse a broadcast value across tasks, so it also serves as a per-worker cache.
        self._shared = spark.sparkContext.broadcast({"definition": config_json})

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Nulls produce no tokens."""
        data, text_offsets = utf8_bytes(texts)
        splits = find_safe_boundaries(data, text_offsets)
        is_start = np.zeros(len(data) + 1, bool)
        # Unlike a space, a line feed at a split point is a separate pre-token.
        is_start[text_offsets] = is_start[splits] = is_start[
            splits[data[splits] == 0x0A] + 1
        ] = True
        is_start[_find_punctuation_boundaries(data)] = True
        bounds = np.flatnonzero(is_start)
        fragments = split_at(data, bounds).dictionary_encode()
        encoded = self._encoded(fragments.dictionary)
        packed, packed_offsets = utf8_bytes(encoded.take(fragments.indices))
        return (
            packed.view(np.uint32),
            packed_offsets[np.searchsorted(bounds, text_offsets)] // 4,
        )

    def _encoded(self, fragments: pa.Array) -> pa.Array:
        """Return each distinct fragment's token ids as packed uint32 bytes, using the cache."""
        worker_state = self._shared.value
        cache = worker_state.get("remembered") or self._tokenised(fragments[:0])
        positions = pc.index_in(cache["fragment"], fragments)
        hit_indices = positions.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(fragments)), hit_indices)
        new_entries = self._tokenised(fragments.take(miss_indices))
        ids = pa.concat_arrays(
            [cache["ids"].filter(positions.is_valid()), new_entries["ids"]]
        )

        if len(cache) > _MAX_REMEMBERED:
            cache = cache[: _MAX_REMEMBERED // 2]
        is_cacheable = pc.less_equal(
            pc.binary_length(new_entries["fragment"]), _MAX_CACHED_BYTES
        )
        worker_state["remembered"] = pa.concat_batches(
            [cache, new_entries.filter(is_cacheable)]
        )
        return ids.take(np.argsort(np.concatenate([hit_indices, miss_indices])))

    def _tokenised(self, fragments: pa.Array) -> pa.RecordBatch:
        """Tokenize fragments into a record batch with ``fragment`` and ``ids`` columns.

        The overhead of a tokenizer call equals the cost of encoding a word, so words are joined
        into chunks. The ids are then split back into fragments using each token's byte length.
        """
        worker_state = self._shared.value
        if "tokenizer" not in worker_state:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            worker_state["tokenizer"] = tokenizer = Tokenizer.from_str(
                worker_state["definition"]
            )
            tokenizer.encode_special_tokens = True
            tokens = map(tokenizer.id_to_token, range(self.vocabulary_size))
            worker_state["token_bytes"] = np.array(
                [len(token or "") for token in tokens]
            )

        chunks, ids = [[]], array("I")
        for fragment in fragments.to_numpy(False):
            if (
                fragment[0] != " "
                or not fragment[1:2].isalnum()
                or len(chunks[-1]) >= _RUN_WORDS
            ):
                chunks.append([])
            chunks[-1].append(fragment)
        encode = partial(
            worker_state["tokenizer"].encode_batch_fast, add_special_tokens=False
        )
        for chunk in chunks:
            ids.extend(encode(["".join(chunk)])[0].ids)
        offsets = sizes_to_offsets(worker_state["token_bytes"][ids]).searchsorted(
            utf8_bytes(fragments)[1]
        )
        buffers = [
            None,
            pa.py_buffer(ids.itemsize * offsets),
            pa.py_buffer(ids.tobytes()),
        ]
        packed = pa.Array.from_buffers(pa.large_binary(), len(fragments), buffers)
        return pa.record_batch({"fragment": fragments, "ids": packed})


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and per-value offsets. Nulls are treated as empty."""
    values = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def find_safe_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return offsets of spaces and line feeds followed by a visible character in the same text."""
    is_visible = np.arange(256) > 0x20
    is_visible[list(_UNICODE_SPACE_LEAD_BYTES)] = False
    is_separator = (data == 0x20) | (data == 0x0A)
    is_separator[text_offsets[text_offsets > 0] - 1] = False
    positions = np.flatnonzero(is_separator)
    return positions[is_visible[data[positions + 1]]]


def split_at(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Split UTF-8 ``data`` into strings between consecutive ``bounds``, without copying."""
    return pa.LargeStringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data)
    )


def _find_punctuation_boundaries(data: np.ndarray) -> np.ndarray:
    """Find pre-token boundaries between words and trailing punctuation, to improve cache reuse."""
    is_punctuation = np.isin(np.arange(256), list(punctuation.encode()))
    is_alphanumeric = np.isin(np.arange(256), list((ascii_letters + digits).encode()))
    positions = np.flatnonzero(is_punctuation[data[1:]])
    return positions[is_alphanumeric[data[positions]]] + 1
