"""Test incremental token counts against a full re-encoding of the edited text."""

from __future__ import annotations

import random
from collections import Counter

from garimpo.llm.token_counts import (
    LEAF_BYTES,
    apply_edits,
    attach_edits,
    redacted_token_counts,
    with_token_trees,
)
from garimpo.sources.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    frame,
    generate_text,
    stored,
    with_conflicting_columns,
)

EDITS_SCHEMA = "doc_id long, start long, end long, replacement string"
TEXT_FRAGMENTS = [
    " ",
    " ",
    "\n",
    "\t",
    "\u00a0",
    "'s",
    "'",
    "ll",
    "the",
    "a",
    "12",
    ".",
    "é",
    "漢",
    "🙂",
]


def generate_random_edits(rng, text):
    ends = sorted(
        rng.sample(range(len(text) + 1), min(len(text) + 1, rng.choice([0, 1, 3, 40])))
    )
    for prev_end, end in zip([0, *ends], ends):
        start = max(prev_end, end - rng.choice([0, 0, 1, 2, 9, 900]))
        (n_fragments,) = rng.choices([0, 1, 3, 900], [9, 9, 9, 1])
        yield start, end, "".join(rng.choices(TEXT_FRAGMENTS, k=n_fragments))


def test_counts_stay_exact_across_successive_edits(spark, encoder, plain_ids):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 1500)))
            for _ in range(300)
        ),
    ]
    counted_df = with_token_trees(make_documents(spark, texts), encoder)
    for _ in range(4):
        edits = [
            (doc_id, *edit)
            for doc_id, text in enumerate(texts)
            for edit in generate_random_edits(rng, text or "")
        ]
        for doc_id, start, end, replacement in reversed(edits):
            texts[doc_id] = (
                (texts[doc_id] or "")[:start]
                + replacement
                + (texts[doc_id] or "")[end:]
            )
        counted_df = materialize(
            apply_edits(
                attach_edits(counted_df, frame(spark, edits, EDITS_SCHEMA)), encoder
            )
        )
        for row in counted_df.collect():
            assert row.text == texts[row.doc_id]
            assert row.token_tree.n_tokens == len(plain_ids(row.text))
            assert row.token_tree.chars[1] == len(row.text or "")


def test_counts_stay_exact_for_edits_near_leaf_boundary(spark, encoder, plain_ids):
    text = "ab \n\ncd  it's\n" * 30
    edits = [
        (start, start + n_removed, replacement)
        for start in range(LEAF_BYTES - 4, LEAF_BYTES + 12)
        for n_removed in (0, 1, 2, 3)
        for replacement in ("", " ", "\n", "x", "\n\n")
    ]
    counted_df = with_token_trees(make_documents(spark, [text] * len(edits)), encoder)
    edits_df = frame(
        spark, [(doc_id, *edit) for doc_id, edit in enumerate(edits)], EDITS_SCHEMA
    )
    for row in apply_edits(attach_edits(counted_df, edits_df), encoder).collect():
        assert row.token_tree.n_tokens == len(plain_ids(row.text))


def test_small_edit_to_long_text_reencodes_few_characters(spark, encoder, plain_ids):
    counted_df = with_token_trees(
        make_documents(spark, [generate_text(1, 100_000)]), encoder
    )
    edits_df = frame(spark, [(0, 300_000, 300_005, "changed")] * 2, EDITS_SCHEMA)
    (row,) = apply_edits(attach_edits(counted_df, edits_df), encoder).collect()
    assert row.text.count("changed") == 1
    assert row.token_tree.n_tokens == len(plain_ids(row.text))
    assert row.token_tree.n_encoded_chars < 3 * LEAF_BYTES


def test_handles_edge_case_edits_and_rows(spark, encoder):
    documents_df = frame(
        spark,
        [(1, "abcdef"), (1, "abcdef"), (None, "as it was"), (2, None)],
        "doc_id long, text string",
    )
    edits = [
        (1, -5, 2, "<"),
        (1, 1, 3, None),
        (1, 5, 99, ">"),
        (1, None, 4, "no"),
        (2, 7, 3, "new"),
    ]
    counted_df = with_token_trees(
        with_conflicting_columns(documents_df, "token_tree", "edits", "n_tokens"),
        encoder,
    )
    edited_rows = apply_edits(
        attach_edits(counted_df, frame(spark, edits, EDITS_SCHEMA)), encoder
    ).collect()
    assert Counter(
        (row.text, row.token_tree.n_tokens, row.n_tokens) for row in edited_rows
    ) == {
        ("<de>", 3, "extra"): 2,
        ("as it was", 3, "extra"): 1,
        ("new", 1, "extra"): 1,
    }


def test_empty_input_returns_no_rows(spark, encoder):
    counted_df = with_token_trees(make_documents(spark, []), encoder)
    assert (
        apply_edits(
            attach_edits(counted_df, frame(spark, [], EDITS_SCHEMA)), encoder
        ).collect()
        == []
    )


def test_sample_corpus_counts_match_and_unedited_rows_are_not_reencoded(
    spark, corpus, plain_ids
):
    counts = {row.doc_id: row for row in redacted_token_counts(spark, corpus).collect()}
    for row in stored(corpus, "documents"):
        assert counts[row["doc_id"]].n_tokens == len(plain_ids(row["text"]))
    unedited_rows = [row for row in counts.values() if not row.n_edits]
    assert 0 < len(unedited_rows) < len(counts)
    assert all(
        row.n_tokens_edited == row.n_tokens and not row.n_reencoded_chars
        for row in unedited_rows
    )
