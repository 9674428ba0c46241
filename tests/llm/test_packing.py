"""Check tokenization against the library, plans against best-fit, and pieces against token ids."""

from __future__ import annotations

import random
import zlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from garimpo.errors import ConfigurationError
from garimpo.llm.packing import assemble_sequences, pack_documents, packed_documents
from garimpo.llm.packing_plan import plan_sequences
from garimpo.llm.tokenizer import Encoder
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    frame,
    generate_text,
    stored,
    with_conflicting_columns,
)

EDGE_CASE_TEXT_STRATEGY = st.text(
    " \n\t\r\x1c\x85\u00a0\u1680\u2003\u3000'stllae1.é漢🙂", max_size=30
)


def best_fit_decreasing(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        best_bin = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(best_bin) if best_bin < len(free_space) else capacity)
            - length,
        )
    return len(free_space)


def expected_pieces(doc_id, ids, capacity):
    boundaries = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
    for piece_index, (start, end) in enumerate(pairwise(boundaries)):
        yield doc_id, piece_index, start, end - start, zlib.crc32(
            np.array(ids[start:end], "<u4")
        )


def count_gapless_sequences(pieces, capacity):
    sequences = defaultdict(list)
    for piece in pieces:
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        *starts, end = accumulate(lengths, initial=0)
        assert list(offsets) == starts and end <= capacity
    return len(sequences)


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.none() | EDGE_CASE_TEXT_STRATEGY | st.sampled_from(EDGE_CASE_TEXTS),
        max_size=6,
    )
)
def test_fragment_encoding_matches_full_text_encoding(encoder, plain_ids, texts):
    ids, offsets = encoder.encode(pa.array(["skipped ", *texts], pa.string())[1:])
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == list(
        map(plain_ids, texts)
    )


def test_fragment_cache_eviction_preserves_token_ids(spark, monkeypatch, plain_ids):
    monkeypatch.setattr("garimpo.llm.tokenizer._MAX_REMEMBERED", 50)
    small_cache_encoder = Encoder(spark)
    for seed in (1, 2, 3, 1, 4, 2, 2):
        text = f"{generate_text(seed, 40)} {'long' * 30}"
        assert small_cache_encoder.encode(pa.array([text]))[0].tolist() == plain_ids(
            text
        )


def test_rejects_unsupported_pre_tokenizer(spark, tmp_path):
    (tmp_path / "other.json").write_text('{"pre_tokenizer": {"type": "Metaspace"}}')
    with pytest.raises(ConfigurationError):
        Encoder(spark, tmp_path / "other.json")


@settings(max_examples=200, deadline=None)
@given(st.integers(1, 40), st.data())
def test_plan_uses_every_piece_once(capacity, data):
    counts = data.draw(
        st.dictionaries(st.integers(1, capacity), st.integers(1, 9) | st.just(10**12))
    )
    planned_counts = Counter()
    for pieces, n_sequences in plan_sequences(counts, capacity):
        assert sum(pieces.elements()) <= capacity and n_sequences > 0
        planned_counts.update(
            {length: count * n_sequences for length, count in pieces.items()}
        )
    assert planned_counts == counts


@pytest.mark.parametrize(
    ("lengths", "capacity"), [([4, 4, 3, 3, 3, 3], 10), ([7, 7, 3, 3, 3, 3, 3, 3], 16)]
)
def test_exact_pairs_and_triples_beat_best_fit(lengths, capacity):
    assert (
        sum(
            n_sequences for _, n_sequences in plan_sequences(Counter(lengths), capacity)
        )
        == 2
    )
    assert best_fit_decreasing(lengths, capacity) == 3


@pytest.mark.parametrize("typical", [4, 5, 6, 6.5])
def test_plan_is_no_worse_than_best_fit_on_realistic_lengths(typical):
    rng = random.Random(1)
    lengths = [int(rng.lognormvariate(typical, 0.9)) % 1024 + 1 for _ in range(20_000)]
    plan = plan_sequences(Counter(lengths), 1024)
    assert sum(n_sequences for _, n_sequences in plan) <= best_fit_decreasing(
        lengths, 1024
    )


def test_edge_case_rows_round_trip_through_packing(spark, plain_ids):
    texts = [
        *EDGE_CASE_TEXTS,
        *(" a" * n for n in (62, 63, 64, 127, 128)),
        generate_text(1, 30_000),
    ]
    rows = [*enumerate(texts), (None, "no id"), (99, "twice"), (99, "twice")]
    documents_df = with_conflicting_columns(
        frame(spark, rows, "doc_id long, text string"), "length", "lane", "rank"
    )
    packed_df = pack_documents(documents_df, capacity=64, with_ids=True)
    pieces = packed_df.collect()

    expected = [
        piece
        for doc_id, text in rows
        for piece in expected_pieces(doc_id, plain_ids(text) + [2], 64)
    ]
    assert Counter(piece[:5] for piece in pieces) == Counter(expected)
    sequences = {
        row.sequence_id: row.input_ids
        for row in assemble_sequences(packed_df).collect()
    }
    assert count_gapless_sequences(pieces, 64) == len(sequences)
    for piece in pieces:
        ids = sequences[piece.sequence_id][piece.offset : piece.offset + piece.length]
        assert zlib.crc32(np.array(ids, "<u4")) == piece.ids_crc32


def test_empty_input_returns_no_rows(spark):
    assert pack_documents(make_documents(spark, [])).collect() == []


def test_sample_corpus_packs_all_pieces_no_worse_than_best_fit(
    spark, corpus, plain_ids
):
    pieces = packed_documents(spark, corpus).collect()
    assert sorted(piece[:5] for piece in pieces) == sorted(
        piece
        for row in stored(corpus, "documents")
        for piece in expected_pieces(row["doc_id"], plain_ids(row["text"]) + [2], 1024)
    )
    lengths = [piece.length for piece in pieces]
    assert count_gapless_sequences(pieces, 1024) <= best_fit_decreasing(lengths, 1024)
