"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from garimpo.llm import jaccard
from garimpo.llm.shingles import (
    BAND_SHIFT,
    compute_signatures,
    select_candidate_signatures,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    frame,
    generate_text,
    stored,
    with_conflicting_columns,
    split_words,
)


def make_shingles(text, width):
    words = [word.encode().lower() for word in split_words(text)]
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, 1))
        if words
    }


def links(shingle_sets, percent):
    for a, b in combinations(shingle_sets, 2):
        min_size, max_size = sorted((len(shingle_sets[a]), len(shingle_sets[b])))
        if min_size and 100 * min_size >= percent * max_size:
            overlap = len(shingle_sets[a] & shingle_sets[b])
            if 100 * overlap >= percent * (min_size + max_size - overlap):
                yield a, b


def brute_force_clusters(texts, width, percent):
    shingle_sets = {doc_id: make_shingles(text, width) for doc_id, text in texts}
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    for a, b in links(shingle_sets, percent):
        if groups[a] is not groups[b]:
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    min_id_by_set = {
        frozenset(shingle_sets[doc_id]): doc_id
        for doc_id in sorted(shingle_sets, reverse=True)
    }
    return sorted(
        (
            doc_id,
            len(shingles),
            min(groups[doc_id]),
            min_id_by_set[frozenset(shingles)] if shingles else doc_id,
        )
        for doc_id, shingles in shingle_sets.items()
    )


def generate_near_duplicates(seed, n_words, n_copies, max_edits):
    rng = random.Random(seed)
    for _ in range(n_copies):
        words = split_words(generate_text(seed, n_words))
        for _ in range(rng.randint(1, max_edits)):
            pos = rng.randrange(len(words) + 1)
            words[pos : pos + rng.randint(0, 1)] = [
                f"new{rng.randrange(3)}"
            ] * rng.randint(0, 1)
        yield " ".join(words)


def make_duplicate_heavy_texts():
    rng = random.Random(0)
    chain_words = split_words(generate_text(9, 200))
    return [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *("One", "one two", "ONE\ttwo ", "two one", "É", "é"),
        *generate_near_duplicates(1, 130, 200, 6),
        *generate_near_duplicates(2, 65, 60, 3),
        *generate_near_duplicates(3, 20_000, 3, 100),
        *(" ".join(chain_words[i : i + 100]) for i in range(0, 100, 4)),
        *(" ".join(rng.choices("ab", k=rng.randint(3, 40))) for _ in range(120)),
    ]


@pytest.mark.parametrize(
    "threshold", [Fraction(9, 10), Fraction(4, 5), Fraction(3, 10), Fraction(1)]
)
def test_similar_sets_share_a_signature_that_bounds_their_overlap(threshold):
    rng = random.Random(0)
    for _ in range(1500):
        union_size, bands = rng.randint(1, 140), rng.sample(range(8), rng.randint(1, 3))
        tokens = [
            rng.choice(bands) << BAND_SHIFT | rng.getrandbits(55)
            for _ in range(union_size)
        ]
        if rng.random() < 0.5:
            tokens.sort()
        diff_size = int(union_size * (1 - threshold))
        split = rng.randint(0, diff_size)
        token_sets = [
            np.sort(exclusive + tokens[diff_size:])
            for exclusive in (tokens[:split], tokens[split:diff_size])
        ]
        signatures, bounds = zip(
            *(compute_signatures(token_set, threshold) for token_set in token_sets)
        )
        _, *shared_indices = np.intersect1d(*signatures, return_indices=True)
        candidate_masks = [
            select_candidate_signatures(token_set, set_bounds[indices], threshold)
            & (set_bounds[indices] >= union_size - diff_size)
            for token_set, set_bounds, indices in zip(
                token_sets, bounds, shared_indices
            )
        ]
        assert (candidate_masks[0] & candidate_masks[1]).any()


def test_signature_count_is_linear_in_set_size():
    tokens = np.sort(
        7 << BAND_SHIFT | np.random.default_rng(0).integers(0, 2**55, 50_000)
    )
    signatures, _ = compute_signatures(tokens, Fraction(9, 10))
    assert len(signatures) < 2 * len(tokens) and not set(signatures) & set(tokens)


@pytest.mark.parametrize(("width", "percent", "direct"), [(3, 90, 10**9), (5, 80, 0)])
def test_groups_match_brute_force(spark, monkeypatch, width, percent, direct):
    monkeypatch.setattr(jaccard, "TILE_SIDE", 32)
    monkeypatch.setattr(jaccard, "MAX_DIRECT_COMPARISONS", direct)
    texts = make_duplicate_heavy_texts()
    groups_df = jaccard.find_similarity_groups(
        make_documents(spark, texts), width, percent / 100
    )
    assert sorted(groups_df.collect()) == brute_force_clusters(
        enumerate(texts), width, percent
    )


def test_finds_all_similar_pairs_of_distinct_sets(spark):
    texts = [
        *make_duplicate_heavy_texts(),
        generate_text(7, 12),
        generate_text(7, 11),
        generate_text(7, 10),
    ]
    min_id_by_set = {
        frozenset(make_shingles(text, 3)): doc_id
        for doc_id, text in reversed(list(enumerate(texts)))
    }
    expected = links(
        {doc_id: shingles for shingles, doc_id in min_id_by_set.items()}, 90
    )
    pairs = jaccard.find_similar_pairs(make_documents(spark, texts), 3, 0.9).collect()
    assert sorted(pair[:2] for pair in pairs) == sorted(
        tuple(sorted(pair)) for pair in expected
    )
    assert (len(texts) - 3, len(texts) - 2, 0.9) in pairs


def test_deduplication_keeps_one_unchanged_row_per_group(spark):
    expected = [
        (1, generate_text(1, 99)),
        (1, generate_text(2, 99)),
        (None, generate_text(3, 99)),
        (7, None),
        (8, ""),
        (8, ""),
    ]
    duplicates = [
        (1, generate_text(1, 99)),
        (2, generate_text(1, 98)),
        (None, generate_text(2, 99)),
        (None, generate_text(3, 99)),
    ]
    documents_df = with_conflicting_columns(
        frame(spark, duplicates + expected, "doc_id long, text string"),
        "text_hash",
        "listed_id",
    )
    deduplicated_df = jaccard.drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert Counter(map(tuple, deduplicated_df.collect())) == Counter(
        row + ("extra", "extra") for row in expected
    )


def test_summary_broadcasts_are_destroyed_before_the_join(spark, monkeypatch):
    broadcast = spark.sparkContext.broadcast
    merged_signatures = jaccard._merged_signatures
    broadcasts, valid_at_join = [], []

    def spy_broadcast(value):
        broadcasts.append(broadcast(value))
        return broadcasts[-1]

    def spy_merged_signatures(postings):
        valid_at_join.extend(summary._jbroadcast.isValid() for summary in broadcasts)
        return merged_signatures(postings)

    monkeypatch.setattr(spark.sparkContext, "broadcast", spy_broadcast)
    monkeypatch.setattr(jaccard, "_merged_signatures", spy_merged_signatures)
    texts = [generate_text(1, 99), generate_text(1, 98), generate_text(2, 99)]
    groups_df = jaccard.find_similarity_groups(make_documents(spark, texts))
    assert sorted(groups_df.collect()) == brute_force_clusters(enumerate(texts), 5, 80)
    assert valid_at_join == [False, False]


def test_empty_input_returns_no_rows(spark):
    assert jaccard.find_similarity_groups(make_documents(spark, [])).collect() == []


def test_sample_corpus_matches_brute_force(spark, corpus):
    texts = [(row["doc_id"], row["text"]) for row in stored(corpus, "documents")]
    groups = jaccard.near_duplicate_groups(spark, corpus).collect()
    assert sorted(groups) == brute_force_clusters(texts, 3, 90)
