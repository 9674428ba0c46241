"""Detect benchmark contamination in training documents, allowing for word substitutions.

A spaced seed hashes the words at the 1 positions of a fixed mask and skips the 0 positions. The
masks guarantee that every window within the substitution limit has at least one unchanged seed.
Items and documents are joined on seed, and each candidate match is verified by comparing the
surrounding words. An item shorter than every mask gets a single seed covering all its words.

Words are split on ASCII whitespace and compared by hash, ignoring case and punctuation.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from garimpo.errors import ConfigurationError
from garimpo.functions.sql import exprs
from garimpo.llm.batches import Batches, split_batches, hash_windows, hash_words
from garimpo.llm.corpus import (
    select_keyed_texts,
    read_table,
    tune_session,
    anti_join_keys,
)
from garimpo.llm.summaries import BloomFilter
from garimpo.operators.keyed import broadcast_if_small
from garimpo.sources.files import PathLike
from garimpo.sources.scratch import materialize

# For broadcast sizing: a seed with its context is about as large as this many narrow rows.
_ROWS_PER_SEED = 4


@dataclass(frozen=True)
class OverlapRule:
    """Defines an overlap as ``window`` aligned words with at most ``substitutions`` mismatches.

    An item with at most ``window - substitutions`` words must match in full. This applies even to
    single-word items, so an item that is a common phrase matches every document containing it.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("11111111", "111010111", "1110100111", "1100111011")

    def __post_init__(self) -> None:
        if not 0 <= self.substitutions < self.window <= 31:
            raise ConfigurationError(
                "A window has up to 31 words, and fewer substitutions"
            )
        if any(
            mask.strip("0") != mask or not 0 < len(mask) <= self.window
            for mask in self.masks
        ):
            raise ConfigurationError(
                "A mask starts and ends with 1, and fits into the window"
            )
        placements = [
            {shift + pos for pos in positions}
            for positions in self.seed_places()
            for shift in range(self.window - positions[-1])
        ]
        for substituted in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(substituted) for placement in placements):
                raise ConfigurationError(
                    f"No mask survives substitutions at {substituted}"
                )

    def seed_places(self) -> list[list[int]]:
        """Return the word positions hashed by each mask."""
        return [
            [pos for pos, bit in enumerate(mask) if bit == "1"] for mask in self.masks
        ]

    @property
    def shortest_mask(self) -> int:
        """Length of the shortest mask, in words."""
        return min(map(len, self.masks))

    @property
    def lead(self) -> int:
        """Maximum number of words that can precede a seed within a window."""
        return self.window - self.shortest_mask


DEFAULT_RULE = OverlapRule()


def contaminated_documents(
    spark: SparkSession, data_dir: PathLike, *, rule: OverlapRule = DEFAULT_RULE
) -> DataFrame:
    """List the documents that contain benchmark passages, with the items they match."""
    documents, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_overlaps(documents, items, rule)


def find_overlaps(
    documents: DataFrame, items: DataFrame, rule: OverlapRule = DEFAULT_RULE
) -> DataFrame:
    """Return one row per overlapping ``(doc_id, item_id)`` pair.

    ``start_word`` and ``end_word`` bound the document's matching words across all overlaps, and
    ``n_equal`` is the maximum number of matching words in a single window.

    Null and empty texts never match, on either side. Texts are searched without truncation. Rows
    with duplicate or null ids are aggregated under that id. Other columns are ignored, and the
    result is empty if either input is empty.
    """
    aggs = (
        "min(start_word) AS start_word",
        "max(end_word) AS end_word",
        "max(n_equal) AS n_equal",
    )
    windows = _find_verified_windows(documents, items, rule)
    return windows.groupBy("doc_id", "item_id").agg(*exprs(*aggs))


def drop_contaminated(
    documents: DataFrame, items: DataFrame, rule: OverlapRule = DEFAULT_RULE
) -> DataFrame:
    """Drop rows whose own text overlaps a benchmark item, leaving all columns unchanged."""
    keys = (
        _find_verified_windows(documents, items, rule)
        .select("doc_id", "text_hash")
        .distinct()
    )
    return anti_join_keys(documents, materialize(keys))


def _find_verified_windows(
    documents: DataFrame, items: DataFrame, rule: OverlapRule
) -> DataFrame:
    tune_session(documents.sparkSession)
    items = items.select("item_id", "text").distinct()

    def select_item_seeds(
        seeds: np.ndarray, mask_length: int, offsets: np.ndarray
    ) -> np.ndarray:
        if mask_length < rule.shortest_mask:
            return offsets[:-1][np.diff(offsets) == mask_length]
        return np.arange(len(seeds))

    item_seeds = materialize(
        _extract_seeds(
            items, rule, range(1, rule.shortest_mask), select_item_seeds, outside=0
        )
        .selectExpr(
            "seed", "item_id", "n_words AS item_words", "context AS item_context"
        )
        .distinct()
    )
    # Hash the corpus only at the short lengths that actually occur among the items.
    n_seeds, short_lengths = item_seeds.selectExpr(
        "count(*)",
        f"collect_set(item_words) FILTER (WHERE item_words < {rule.shortest_mask})",
    ).head()
    # Almost no corpus seeds have a match, so prefilter with a Bloom filter to avoid shuffling them.
    bloom = BloomFilter(item_seeds.select("seed"))
    texts = select_keyed_texts(documents)
    doc_seeds = _extract_seeds(
        texts, rule, short_lengths, lambda seeds, *_: bloom.passing(seeds), outside=1
    )
    candidates = doc_seeds.join(
        broadcast_if_small(item_seeds, _ROWS_PER_SEED * n_seeds), "seed"
    )

    positions = range(rule.lead + rule.window)
    match_bits = " + ".join(
        f"IF(context[{i}] = item_context[{i}], {1 << i}L, 0L)" for i in positions
    )
    window_exprs = [
        f"equal & {(2**rule.window - 1) << shift}L" for shift in range(rule.lead + 1)
    ]
    return (
        candidates.selectExpr(
            "* EXCEPT (context, item_context)", f"{match_bits} AS equal"
        )
        .selectExpr("*", f"explode(array({', '.join(window_exprs)})) AS agreeing")
        .where(
            f"bit_count(agreeing) >= least({rule.window - rule.substitutions}, item_words)"
        )
        .selectExpr(
            "doc_id",
            "text_hash",
            "item_id",
            "context_start + length(bin(agreeing & -agreeing)) - 1 AS start_word",
            "context_start + length(bin(agreeing)) AS end_word",
            "bit_count(agreeing) AS n_equal",
        )
    )


def _extract_seeds(
    texts: DataFrame,
    rule: OverlapRule,
    short_lengths: Iterable[int],
    select_seeds: Callable[[np.ndarray, int, np.ndarray], np.ndarray],
    outside: int,
) -> DataFrame:
    """Extract the selected seeds, each with context covering every window that can contain it.

    Each of ``short_lengths`` adds an all-ones mask to the rule's masks. ``select_seeds`` takes one
    mask's seeds, the mask length and the text offsets, and returns the seed indices to keep.

    Out-of-bounds context positions are padded with ``outside``. Items and documents use different
    values, so their padding never matches.
    """
    key_schema = texts.drop("text").schema
    names = [*key_schema.names, "seed", "n_words", "context_start", "context"]
    seed_positions = [*rule.seed_places(), *map(range, short_lengths)]
    context_offsets = np.arange(-rule.lead, rule.window)

    def generate_seeds(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            word_hashes, offsets = hash_words(batch["text"], _normalize_words)
            for positions in seed_positions:
                seeds = hash_windows(word_hashes, positions)
                starts = select_seeds(seeds, positions[-1] + 1, offsets)
                rows = offsets.searchsorted(starts, "right") - 1
                in_bounds = starts + positions[-1] < offsets[rows + 1]
                starts, rows = starts[in_bounds], rows[in_bounds]
                row_start = offsets[rows]
                row_end = offsets[rows + 1]
                indices = starts[:, None] + context_offsets
                context = word_hashes.take(indices, mode="clip").astype(np.int32)
                context[
                    (indices < row_start[:, None]) | (indices >= row_end[:, None])
                ] = outside
                contexts = pa.FixedSizeListArray.from_arrays(
                    context.ravel(), len(context_offsets)
                )
                seed_cols = (
                    seeds[starts].view(np.int64),
                    row_end - row_start,
                    indices[:, 0] - row_start,
                )
                key_cols = batch.drop_columns("text").take(rows).columns
                yield pa.record_batch(
                    [*key_cols, *seed_cols, contexts.cast(pa.list_(pa.int32()))], names
                )

    seed_ddl = "seed long, n_words long, context_start long, context array<int>"
    return texts.mapInArrow(generate_seeds, f"{key_schema.toDDL()}, {seed_ddl}")


def _normalize_words(words: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(pc.utf8_lower(words), r"[^\pL\pM\pN]+", "")
