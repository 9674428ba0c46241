"""Shingle sets sorted by ascending corpus frequency, and their prefix-filtering signatures.

Under a global ordering, two similar sets must share a token in their prefixes. A rare prefix token
is a signature on its own. A frequent token would generate too many candidate pairs, so the prefix
is extended until similar sets must share two or three tokens, and those combinations are used as
the signatures.

The method follows Wang et al., "Local Similarity Search for Unstructured Text" (SIGMOD 2016).
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from fractions import Fraction
from itertools import combinations, pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from garimpo.llm.batches import (
    Batches,
    sizes_to_offsets,
    split_batches,
    hash_windows,
    hash_words,
)
from garimpo.llm.summaries import aggregate_vector

# A token is a positive 64-bit integer that sorts rarest first. From the high bits down, it packs
# the shingle's frequency band (3 bits), word frequency score (5 bits) and hash (55 bits).
BAND_SHIFT = 60
_FREQUENCY_SHIFT = 55

# Tokens per signature for each frequency band. Each band is four times as frequent as the last.
COMBINATION_SIZES = (1, 2, 2, 2, 3, 3, 3, 3)

COUNTER_BITS = 20


class ShingleOrder:
    """Converts texts to sets of word shingles, sorted by their frequency across ``texts``.

    Frequencies are estimated with two tables of ``2**counter_bits`` hashed counters. They only
    determine the ordering, which does not affect the join result; a better ordering just generates
    fewer candidate pairs. While counting, each task uses 16 bytes per counter.
    """

    def __init__(self, texts: DataFrame, width: int, counter_bits: int):
        self._width = width
        self._shift = 64 - counter_bits

        def update_counts(counters: np.ndarray, batches: Batches) -> None:
            word_counts, shingle_counts = np.split(counters, 2)
            for batch in split_batches(batches):
                words, starts, _ = self._windows(batch["text"])
                np.add.at(word_counts, self._counter(words), 1)
                np.add.at(
                    shingle_counts,
                    self._counter(hash_windows(words, range(width))[starts]),
                    1,
                )

        counts = aggregate_vector(
            texts.select("text"), update_counts, 2 << counter_bits, np.int64, np.add
        )
        word_counts, shingle_counts = np.split(counts, 2)
        word_scores = np.log2(1 + np.maximum(word_counts - np.median(word_counts), 0))
        word_scores *= 31 / max(word_scores.max(), 1)
        # Many rare shingles collide in each counter, so only counts well above that noise are frequent.
        noise_floor = np.median(shingle_counts)
        band_edges = noise_floor + (8 + 6 * np.sqrt(noise_floor)) * 4.0 ** np.arange(
            len(COMBINATION_SIZES) - 1
        )
        tables = word_scores.astype(np.uint8), np.searchsorted(
            band_edges, shingle_counts
        ).astype(np.uint8)
        self._tables = texts.sparkSession.sparkContext.broadcast(tables)

    def sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the distinct tokens of each text, rarest first."""
        word_scores, shingle_bands = self._tables.value
        words, starts, offsets = self._windows(texts)
        hashes = hash_windows(words, range(self._width))[starts]
        prefix_sums = sizes_to_offsets(word_scores[self._counter(words)])
        tokens = (
            shingle_bands[self._counter(hashes)].astype(np.int64) << BAND_SHIFT
            | (prefix_sums[starts + self._width] - prefix_sums[starts]) // self._width
            << _FREQUENCY_SHIFT
            | (hashes >> 64 - _FREQUENCY_SHIFT).view(np.int64)
        )
        for start, end in pairwise(offsets.tolist()):
            sorted_tokens = np.sort(tokens[start:end])
            yield np.concatenate(
                [
                    sorted_tokens[:1],
                    sorted_tokens[1:][sorted_tokens[1:] != sorted_tokens[:-1]],
                ]
            )

    def close(self) -> None:
        """Destroy the broadcast tables. Call only once no query plan still needs ``sets``."""
        self._tables.destroy()

    def _windows(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the word hashes, each shingle's start index and each text's shingle offset."""
        words, offsets = hash_words(texts, pc.ascii_lower)
        sizes = np.diff(offsets)
        # Pad non-empty texts with too few words to exactly one shingle.
        padding = np.where(sizes > 0, np.maximum(self._width - sizes, 0), 0)
        words = np.insert(words, np.repeat(offsets[1:], padding), 0)
        shingles_per_text = np.where(sizes > 0, sizes + padding - self._width + 1, 0)
        offsets = sizes_to_offsets(shingles_per_text)
        skipped_words = (sizes_to_offsets(sizes + padding) - offsets)[:-1]
        return (
            words,
            np.arange(offsets[-1]) + np.repeat(skipped_words, shingles_per_text),
            offsets,
        )

    def _counter(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> self._shift).view(np.int64)


def compute_signatures(
    tokens: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct signatures of a sorted set, each with an upper bound on the overlap.

    Two sets with a Jaccard similarity of at least ``threshold`` share a signature whose bound, in
    both sets, is at least their true overlap. A prefix of rare tokens is extended by up to
    ``_overlap_slack`` tokens. Their bounds are too low for that guarantee, and they are used only
    by ``select_candidate_signatures``.
    """
    size = len(tokens)
    min_overlap = _min_overlap(size, threshold)
    prefix_length = min(size - min_overlap + 1, size)
    num_rare = min(
        int(tokens.searchsorted(1 << BAND_SHIFT)),
        prefix_length + _overlap_slack(size, threshold),
    )
    if num_rare >= prefix_length:
        return tokens[:num_rare], np.arange(size, size - num_rare, -1)

    bounds = dict(zip(tokens[:num_rare].tolist(), range(size, 0, -1)))
    frequent_tokens = tokens[num_rare:].tolist()
    # Both sets in a pair must group tokens identically, so both use the smaller set's size magnitude.
    magnitudes = range(min_overlap.bit_length() - 1, size.bit_length())
    for num_groups in {
        _group_count(1 << magnitude, threshold) for magnitude in magnitudes
    }:
        for signature, bound in _iter_prefix_combinations(
            frequent_tokens, num_groups, size - num_rare, min_overlap
        ):
            bounds[signature] = max(bound, bounds.get(signature, 0))
    return np.fromiter(bounds, np.int64), np.fromiter(bounds.values(), np.int64)


def select_candidate_signatures(
    tokens: np.ndarray, bounds: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return a mask of a set's shared signatures that may yield a match, given their ``bounds``.

    In a large corpus, nearly every set shares some rare token by chance. A truly similar pair
    shares one additional token for each slack token of the smaller set.
    """
    min_overlap = _min_overlap(len(tokens), threshold)
    last_index = len(tokens) - min_overlap + _overlap_slack(len(tokens), threshold)
    if (
        0 < len(bounds) <= _overlap_slack(min_overlap, threshold)
        and not tokens[last_index] >> BAND_SHIFT
    ):
        return np.zeros(len(bounds), bool)
    return bounds >= min_overlap


def _min_overlap(size: int, threshold: Fraction) -> int:
    return -(-size * threshold.numerator // threshold.denominator)


def _overlap_slack(size: int, threshold: Fraction) -> int:
    min_overlap = _min_overlap(size, threshold)
    return min(size - min_overlap, min_overlap) // 2


def _group_count(size: int, threshold: Fraction) -> int:
    """Return the number of token groups that keeps the combination count linear in ``size``.

    Tokens are combined only within a group. Two sets can share three tokens per group without
    sharing a combination, so their overlap must exceed that total. Sets too small for one group
    use single tokens.
    """
    return min(ceil((1 - threshold) * size / 2), (ceil(threshold * size) - 1) // 3)


def _iter_prefix_combinations(
    tokens: list[int], num_groups: int, bound: int, min_overlap: int
) -> Iterator[tuple[int, int]]:
    """Yield a signature and overlap bound for each token combination in the prefix.

    The prefix is extended until a set sharing none of its combinations cannot reach ``min_overlap``.
    """
    tokens_by_group = defaultdict(list)
    for token in tokens:
        k = COMBINATION_SIZES[token >> BAND_SHIFT] if num_groups else 1
        group_tokens = tokens_by_group[k, token % max(num_groups, 1)]
        if len(group_tokens) >= k - 1:
            for other_tokens in combinations(group_tokens, k - 1):
                yield sum(other_tokens, token) % 2**63, bound
            bound -= 1
            if bound < min_overlap:
                return
        group_tokens.append(token)
