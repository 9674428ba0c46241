"""Tests for spaced-seed overlap detection against a brute-force check of every alignment."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from garimpo.errors import ConfigurationError
from garimpo.llm.decontamination import (
    OverlapRule,
    contaminated_documents,
    drop_contaminated,
    find_overlaps,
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


def make_benchmark(spark, texts):
    return make_documents(spark, texts).toDF("item_id", "text")


def normalize_words(text):
    return [
        word
        for raw in split_words(text)
        if (word := "".join(filter(str.isalnum, raw.lower())))
    ]


def brute_force_overlap(text, item):
    doc_words, item_words, windows = normalize_words(text), normalize_words(item), []
    for offset in range(-len(item_words), len(doc_words)):
        match_positions = [
            n
            for n, word in enumerate(item_words, offset)
            if 0 <= n < len(doc_words) and doc_words[n] == word
        ]
        windows += [
            [n for n in match_positions if start <= n < start + 13]
            for start in match_positions
        ]
    windows = [window for window in windows if len(window) >= min(11, len(item_words))]
    return windows and (
        min(map(min, windows)),
        max(map(max, windows)) + 1,
        max(map(len, windows)),
    )


def replace_words(text, positions):
    return " ".join(
        "other" if n in positions else word for n, word in enumerate(split_words(text))
    )


def test_overlaps_match_brute_force(spark):
    rng = random.Random(0)
    items = [
        *EDGE_CASE_TEXTS,
        *(generate_text(n, n) for n in (7, 8, 10, 11, 12, 13, 30, 60)),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(30, 30).upper().replace(" ", "!! | "),
        generate_text(30, 6),
    ]
    texts += [
        replace_words(generate_text(13, 13), positions)
        for k in (2, 3)
        for positions in combinations(range(13), k)
    ]
    for n in range(200):
        leaked_text = replace_words(
            rng.choice(items[-8:]), rng.sample(range(60), rng.randint(0, 25))
        )
        texts.append(
            f"{generate_text(100 + n, rng.randint(0, 9))} {leaked_text} {generate_text(400 + n, rng.randint(0, 9))}"
        )

    actual = find_overlaps(
        make_documents(spark, texts), make_benchmark(spark, items)
    ).collect()
    assert sorted(actual) == [
        (doc_id, item_id, *overlap)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (overlap := brute_force_overlap(text, item))
    ]
    assert len(actual) > 120


@pytest.mark.parametrize("rule", [OverlapRule(), OverlapRule(13, 0, ("1" * 13,))])
def test_short_items_require_full_match(spark, rule):
    lengths = range(1, 12)
    items = make_benchmark(spark, [generate_text(n, n) for n in range(12)])
    cases = [
        (n, prefix_len, suffix_len)
        for n in lengths
        for prefix_len in (0, 20)
        for suffix_len in (0, 20)
    ]
    texts = [
        f"{generate_text(50, a)} {generate_text(n, n).upper()}! {generate_text(51, b)}"
        for n, a, b in cases
    ]
    # Synthetic negatives: items with one word replaced, and items split across two documents.
    clean_texts = [replace_words(generate_text(n, n), [n // 2]) for n in lengths]
    clean_texts += [
        part for n in lengths[1:] for part in generate_text(n, n).split(" ", 1)
    ]
    docs = (
        make_documents(spark, texts + clean_texts)
        .coalesce(1)
        .sortWithinPartitions("doc_id")
    )

    assert sorted(find_overlaps(docs, items, rule).collect()) == [
        (doc_id, n, prefix_len, prefix_len + n, n)
        for doc_id, (n, prefix_len, _) in enumerate(cases)
    ]
    decontaminated = drop_contaminated(docs, items, rule).collect()
    assert sorted(row.text for row in decontaminated) == sorted(clean_texts)


def test_drops_only_contaminated_rows(spark):
    leaked_text = replace_words(generate_text(1, 40), range(4, 40, 5))
    clean_rows = [
        (1, generate_text(2, 40)),
        (1, generate_text(2, 40)),
        (None, generate_text(3, 40)),
        (2, None),
    ]
    contaminated_rows = [
        (1, leaked_text),
        (None, leaked_text),
        (3, f"{generate_text(4, 400_000)} {leaked_text}"),
    ]
    docs = with_conflicting_columns(
        frame(spark, clean_rows + contaminated_rows, "doc_id long, text string"),
        "seed",
        "item_id",
    )
    items = frame(
        spark, [(None, generate_text(1, 40))] * 2, "item_id long, text string"
    )
    decontaminated = drop_contaminated(docs, items).collect()
    assert Counter(map(tuple, decontaminated)) == Counter(
        row + ("extra", "extra") for row in clean_rows
    )


def test_handles_empty_documents_or_benchmark(spark):
    assert (
        find_overlaps(
            make_documents(spark, []), make_benchmark(spark, [generate_text(1, 20)])
        ).collect()
        == []
    )
    assert (
        drop_contaminated(
            make_documents(spark, [generate_text(1, 20)]), make_benchmark(spark, [])
        ).count()
        == 1
    )


def test_rejects_masks_that_could_miss_overlaps():
    with pytest.raises(ConfigurationError, match="No mask survives"):
        OverlapRule(masks=("11111111",))


def test_detects_contamination_in_sample_corpus(spark, corpus):
    items = [
        (row["item_id"], " ".join(normalize_words(row["text"])))
        for row in stored(corpus, "benchmark")
    ]
    texts = [
        (row["doc_id"], " ".join(normalize_words(row["text"])))
        for row in stored(corpus, "documents")
    ]
    expected = {
        (doc_id, item_id)
        for doc_id, text in texts
        for item_id, item in items
        if item in text
    }
    assert (
        expected
        and {row[:2] for row in contaminated_documents(spark, corpus).collect()}
        == expected
    )
