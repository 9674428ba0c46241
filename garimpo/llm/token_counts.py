"""Incremental token counts that are updated after edits without re-encoding the entire text.

Each text is split at pre-token boundaries into leaves of a few hundred bytes, and a segment tree
stores their character and token sums. An edit locates its leaves by descending the character sums.
Only those leaves are re-encoded, and their ancestors' sums are updated.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from garimpo.llm.batches import Batches, split_batches
from garimpo.llm.corpus import read_table, tune_session
from garimpo.llm.pii.patterns import find_base_spans, placeholder
from garimpo.llm.tokenizer import Encoder, split_at, find_safe_boundaries, utf8_bytes
from garimpo.sources.files import PathLike

LEAF_BYTES = 256

# A boundary depends on the next two characters, so an edit within this distance may invalidate it.
_BOUNDARY_CONTEXT = 2

_TREE_SQL_TYPE = "struct<n_tokens: long, n_encoded_chars: long, chars: array<int>, tokens: array<int>>"
_TREE_ARROW_TYPE = pa.struct(
    {
        "n_tokens": pa.int64(),
        "n_encoded_chars": pa.int64(),
        "chars": pa.list_(pa.int32()),
        "tokens": pa.list_(pa.int32()),
    }
)

Leaf = tuple[int, int]
Edit = tuple[int, int, str]


def redacted_token_counts(
    spark: SparkSession, data_dir: PathLike, *, tokenizer: PathLike | None = None
) -> DataFrame:
    """Count each document's tokens before and after PII redaction."""
    encoder = Encoder(spark, tokenizer)
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    redactions = f"""transform({find_base_spans("text")}, span ->
        named_struct('start', span.start, 'end', span.end, 'replacement', {placeholder("span")})
    )"""
    documents_with_edits = with_token_trees(documents, encoder).selectExpr(
        "*", "token_tree.n_tokens", f"{redactions} AS edits"
    )
    return apply_edits(documents_with_edits, encoder).selectExpr(
        "doc_id",
        "n_tokens",
        "bigint(size(edits)) AS n_edits",
        "token_tree.n_tokens AS n_tokens_edited",
        "token_tree.n_encoded_chars AS n_reencoded_chars",
    )


def with_token_trees(documents: DataFrame, encoder: Encoder) -> DataFrame:
    """Add or replace the ``token_tree`` struct column, which can be persisted with the text.

    ``n_tokens`` is the token count, and ``n_encoded_chars`` is the number of characters encoded by
    the last operation. Null or empty texts have no tokens. Rows are processed independently and
    keep their other columns, so IDs may be duplicated or null. Empty input returns no rows.
    """

    def build_trees(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            trees = map(TokenTree.over, _split_into_leaves(batch["text"], encoder))
            tree_column = pa.array(
                [tree.stored(tree.chars[1]) for tree in trees], _TREE_ARROW_TYPE
            )
            yield batch.append_column("token_tree", tree_column)

    tune_session(documents.sparkSession)
    documents = documents.drop("token_tree")
    return documents.mapInArrow(
        build_trees, f"{documents.schema.toDDL()}, token_tree {_TREE_SQL_TYPE}"
    )


def apply_edits(documents: DataFrame, encoder: Encoder) -> DataFrame:
    """Apply each row's ``edits`` to its ``text``, and update its ``token_tree`` to match.

    ``edits`` is an array of structs, each replacing the code points from ``start`` to ``end``
    (exclusive) of the current text with ``replacement``. A null replacement deletes the range.
    Edits are applied in order of start, end and array position. Offsets are clamped to the text,
    overlapping ranges are removed only once, and edits with a null offset are ignored. A null text
    is treated as empty when edited.
    """

    def edit_batches(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            texts = batch["text"].to_pylist()
            sums = (
                batch["token_tree"].field(name).to_pylist()
                for name in ("chars", "tokens")
            )
            trees = list(map(TokenTree, *sums))
            dirty_regions = []
            for row, raw_edits in enumerate(batch["edits"].to_pylist()):
                if edits := _normalize_edits(
                    raw_edits or [], len(text := texts[row] or "")
                ):
                    texts[row] = _splice_text(text, 0, len(text), edits)
                    dirty_regions += [
                        (row, *region) for region in trees[row].regions(text, edits)
                    ]

            encoded_chars = [0] * len(batch)
            new_leaves = _split_into_leaves(
                pa.array([text for *_, text in dirty_regions], pa.large_string()),
                encoder,
            )
            for (row, slots, text), leaves in zip(dirty_regions, new_leaves):
                trees[row].replace(slots, leaves)
                encoded_chars[row] += len(text)
            columns = dict(zip(batch.schema.names, batch.columns))
            columns["text"] = pa.array(texts, batch["text"].type)
            columns["token_tree"] = pa.array(
                list(map(TokenTree.stored, trees, encoded_chars)), _TREE_ARROW_TYPE
            )
            yield pa.record_batch(columns)

    tune_session(documents.sparkSession)
    return documents.mapInArrow(edit_batches, documents.schema)


def attach_edits(documents: DataFrame, edits: DataFrame) -> DataFrame:
    """Group edit rows by ``doc_id`` and left-join them to the documents as an ``edits`` array.

    Edit rows have ``doc_id``, ``start``, ``end`` and ``replacement``. Identical edits are
    deduplicated.
    """
    edits_agg = F.expr(
        "sort_array(collect_set(struct(start, end, replacement))) AS edits"
    )
    return documents.drop("edits").join(
        edits.groupBy("doc_id").agg(edits_agg), "doc_id", "left"
    )


@dataclass
class TokenTree:
    """An array-backed segment tree of character and token counts.

    Node 1 is the root, and node n has children 2n and 2n + 1. The second half of each array holds
    the leaf slots in text order. Slots may be empty.
    """

    chars: list[int]
    tokens: list[int]

    @classmethod
    def over(cls, leaves: Sequence[Leaf]) -> TokenTree:
        """Build a tree from (character count, token count) leaves."""
        padding = [0] * ((1 << max(len(leaves) - 1, 0).bit_length()) - len(leaves))
        return cls(
            *(
                _build_sum_tree([leaf[metric] for leaf in leaves] + padding)
                for metric in (0, 1)
            )
        )

    def stored(self, n_encoded_chars: int) -> tuple:
        """Serialize the tree as a value for the ``token_tree`` column."""
        return self.tokens[1], n_encoded_chars, self.chars, self.tokens

    def regions(self, text: str, edits: list[Edit]) -> list[tuple[range, str]]:
        """Return the slot ranges affected by the edits, with their new text, in reverse order.

        Reverse order ensures that a range that grows does not shift those still to be replaced.
        """
        dirty_regions = []
        for edit in edits:
            first_slot, start = self._slot_at(edit[0] - _BOUNDARY_CONTEXT)
            last_slot, last_start = self._slot_at(edit[1] - 1)
            region_edits = []
            if dirty_regions and first_slot < dirty_regions[-1][0].stop:
                slots, start, _, region_edits = dirty_regions.pop()
                first_slot = slots.start
            region_edits.append(edit)
            end = last_start + self.chars[self._width + last_slot]
            dirty_regions.append(
                (range(first_slot, last_slot + 1), start, end, region_edits)
            )
        return [
            (slots, _splice_text(text, *splice_args))
            for slots, *splice_args in reversed(dirty_regions)
        ]

    def replace(self, slots: range, leaves: list[Leaf]) -> None:
        """Replace the leaves in a slot range and update their ancestors' sums."""
        if sum(chars for chars, _ in leaves) > 4 * LEAF_BYTES * len(slots):
            current_leaves = list(
                zip(self.chars[self._width :], self.tokens[self._width :])
            )
            while current_leaves and not current_leaves[-1][0]:
                current_leaves.pop()
            rebuilt_tree = TokenTree.over(
                current_leaves[: slots.start] + leaves + current_leaves[slots.stop :]
            )
            self.chars, self.tokens = rebuilt_tree.chars, rebuilt_tree.tokens
            return
        for index, slot in enumerate(slots):
            start, end = (n * len(leaves) // len(slots) for n in (index, index + 1))
            for metric, sums in enumerate((self.chars, self.tokens)):
                node = self._width + slot
                delta = sum(leaf[metric] for leaf in leaves[start:end]) - sums[node]
                while node:
                    sums[node] += delta
                    node //= 2

    def _slot_at(self, position: int) -> tuple[int, int]:
        """Return the slot containing the character at ``position``, and that slot's start offset."""
        if not self.chars[1]:
            return 0, 0
        node, start = 1, 0
        while node < self._width:
            node *= 2
            if max(position, 0) >= start + self.chars[node]:
                node, start = node + 1, start + self.chars[node]
        return node - self._width, start

    @property
    def _width(self) -> int:
        return len(self.chars) // 2


def _build_sum_tree(level: list[int]) -> list[int]:
    nodes = level
    while len(level) > 1:
        level = [left + right for left, right in zip(level[::2], level[1::2])]
        nodes = level + nodes
    return [0, *nodes]


def _split_into_leaves(texts: pa.Array, encoder: Encoder) -> list[list[Leaf]]:
    """Split each text into leaves and return their character and token counts.

    Texts are split at the first safe boundary in each ``LEAF_BYTES`` block after the first.
    """
    data, offsets = utf8_bytes(texts)
    safe_boundaries = find_safe_boundaries(data, offsets)
    text_start = np.repeat(offsets[:-1], np.diff(safe_boundaries.searchsorted(offsets)))
    block_start = safe_boundaries - (safe_boundaries - text_start) % LEAF_BYTES
    is_split_point = (block_start > text_start) & (np.diff(block_start, prepend=-1) > 0)
    leaf_offsets = np.union1d(offsets, safe_boundaries[is_split_point])
    chunks = split_at(data, leaf_offsets)
    _, token_offsets = encoder.encode(chunks)
    leaves = list(
        zip(pc.utf8_length(chunks).to_pylist(), np.diff(token_offsets).tolist())
    )
    return [
        leaves[start:end]
        for start, end in pairwise(leaf_offsets.searchsorted(offsets).tolist())
    ]


def _normalize_edits(raw_edits: Iterable[dict | None], text_length: int) -> list[Edit]:
    """Return the valid edits as sorted, non-overlapping ranges clamped to the text."""
    valid_edits = (
        edit for edit in raw_edits if edit and None not in (edit["start"], edit["end"])
    )
    edits, end = [], 0
    for edit in sorted(valid_edits, key=lambda edit: (edit["start"], edit["end"])):
        start = min(max(edit["start"], end), text_length)
        end = min(max(edit["end"], start), text_length)
        edits.append((start, end, edit["replacement"] or ""))
    return edits


def _splice_text(text: str, start: int, end: int, edits: list[Edit]) -> str:
    parts = []
    for edit_start, edit_end, replacement in edits:
        parts += [text[start:edit_start], replacement]
        start = edit_end
    return "".join([*parts, text[start:end]])
