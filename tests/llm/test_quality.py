"""Test quality rules against a pure-Python reference, and host verdicts on synthetic hosts."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from garimpo.llm.quality import (
    estimate_beta_prior,
    document_quality,
    evaluate_documents,
    drop_low_quality,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    frame,
    generate_text,
    run_reference_query,
    stored,
    with_conflicting_columns,
    split_words,
)
from tests.support.compare import assert_same_rows

SCHEMA = "doc_id long, text string, source string"
METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def brute_force(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def test_metrics_match_brute_force(spark):
    rng = random.Random(0)
    fragments = ["a ", "a ", "a ", "b\n", "#\t", " \n", "é\r\n"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randint(1, 90))) for _ in range(200)),
        *("x " * n for n in (7, 8, 9)),
        *(generate_text(1, n) for n in (19, 20)),
        *(
            f"{generate_text(2, 15)} {generate_text(3, n)} {generate_text(2, 15)}"
            for n in (69, 70)
        ),
        f"{generate_text(4, 100_000)} {generate_text(4, 50_000)}",
    ]
    documents_df = frame(
        spark, [(n, text, "a") for n, text in enumerate(texts)], SCHEMA
    )
    results = (
        evaluate_documents(documents_df).select("doc_id", *METRIC_COLUMNS).collect()
    )
    assert {row[0]: row[1:] for row in results} == dict(
        enumerate(map(brute_force, texts))
    )


def test_drops_clean_pages_of_failing_host_unless_host_is_small(spark):
    def make_pages(source, n_good, n_bad):
        return [(generate_text(n, 30), source) for n in range(n_good)] + [
            ("too short", source)
        ] * n_bad

    pages = [page for n in range(40) for page in make_pages(f"site{n}.example", 18, 2)]
    pages += make_pages("https://www.Farm.example:8080/a", 5, 45) + make_pages(
        "farm.example", 5, 45
    )
    pages += make_pages("small.example", 1, 2) + make_pages(None, 1, 30)
    documents_df = frame(spark, [(n, *page) for n, page in enumerate(pages)], SCHEMA)
    evaluated_df = evaluate_documents(documents_df)
    clean_by_host = {
        row.host: row for row in evaluated_df.where("NOT base_failed").collect()
    }

    assert {host for host, row in clean_by_host.items() if not row.kept} == {
        "farm.example"
    }
    assert 0.8 < clean_by_host["farm.example"].host_failure_rate < 0.9
    assert 0.1 < clean_by_host["small.example"].host_failure_rate < 0.4
    assert clean_by_host[None].host_failure_rate is None
    assert evaluated_df.where("base_failed AND kept").isEmpty()
    retained_ids = drop_low_quality(documents_df).select("doc_id").collect()
    assert_same_rows(
        retained_ids, evaluated_df.where("kept").select("doc_id").collect()
    )


def test_beta_prior_recovers_host_failure_rate_distribution(spark):
    rng = np.random.default_rng(0)
    n_docs = rng.integers(1, 200, 5000)
    n_failed = rng.binomial(n_docs, rng.beta(3, 12, len(n_docs)))
    counts_df = frame(
        spark, zip(n_docs.tolist(), n_failed.tolist()), "n_docs long, n_failed long"
    )
    assert estimate_beta_prior(counts_df) == pytest.approx((0.2, 15), rel=0.1)


def test_filter_preserves_passing_rows_regardless_of_ids_and_columns(spark):
    passing_rows = [
        (1, generate_text(1, 30), "a"),
        (1, generate_text(1, 30), "a"),
        (None, generate_text(2, 30), None),
    ]
    failing_rows = [
        (1, generate_text(3, 30).upper(), "b"),
        (2, None, None),
        (3, " | ".join(split_words(generate_text(4, 30))), "c"),
    ]
    documents_df = with_conflicting_columns(
        frame(spark, passing_rows + failing_rows, SCHEMA),
        "kept",
        "host",
        "text_hash",
        "words",
    )
    filtered_df = drop_low_quality(documents_df)
    assert filtered_df.columns == documents_df.columns
    assert Counter(map(tuple, filtered_df.collect())) == Counter(
        row + ("extra",) * 4 for row in passing_rows
    )


def test_empty_input_returns_no_rows(spark):
    assert evaluate_documents(frame(spark, [], SCHEMA)).collect() == []


def test_sample_corpus_matches_reference_and_labels(spark, corpus):
    results = (
        document_quality(spark, corpus)
        .select("doc_id", *METRIC_COLUMNS, "kept")
        .collect()
    )
    assert_same_rows(
        [row[:-1] for row in results],
        run_reference_query(corpus, "documents", "document_measures"),
    )

    labels = {row["doc_id"]: bool(row["quality"]) for row in stored(corpus, "labels")}
    label_matches = [
        row.kept == labels[row.doc_id]
        for row in results
        if row.doc_id in labels and row.n_words >= 20
    ]
    assert np.mean(label_matches) > 0.98
