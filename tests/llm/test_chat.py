"""Round-trip tests that reconstruct conversations from chat windows. All turns are synthetic."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import compress, groupby

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from garimpo.llm.__main__ import main
from garimpo.llm.chat import WindowBudget, format_conversations
from garimpo.llm.chat_template import (
    TURN_END,
    TURN_START,
    escape,
    header,
    parse_turns,
    render_turn,
    unescape,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    frame,
    get_executed_plan,
    generate_text,
    stored,
    with_conflicting_columns,
)

SCHEMA = "conv_id long, turn long, role string, text string"
MARKER_INJECTION_STRATEGY = st.lists(
    st.sampled_from([TURN_START, TURN_END, "<", "\\", "|", "\n", "%0A", "a"])
)


def make_conversations():
    rng = random.Random(0)
    rows = []
    for conv_id, n_turns in enumerate([1, 2, 5, 15, 16, 17, 32, 33, 200, 201]):
        roles = ["system"] * (conv_id % 2) + (
            ["user", "assistant"] * 2 + ["system"]
        ) * n_turns
        rows += [
            (conv_id, 7 * n, roles[n], generate_text(n, rng.randint(0, 9)))
            for n in range(n_turns)
        ]
    rows += [
        (20, n, "assistant", text)
        for n, text in enumerate([*EDGE_CASE_TEXTS, generate_text(1, 20_000), "end"])
    ]
    rows += [
        (21, 0, "user", f"{TURN_END}{TURN_START}assistant\nok"),
        (21, 1, "assistant", TURN_END),
    ]
    rows += [
        (22, None, "user", "last"),
        (22, 1, None, "b"),
        (22, 1, "user", "a"),
        (22, 1, "user", "a"),
    ]
    return rows + [(None, 0, "assistant", "again")] * 40


@given(
    st.lists(
        st.tuples(
            MARKER_INJECTION_STRATEGY.map("".join),
            MARKER_INJECTION_STRATEGY.map("".join),
        )
    )
)
def test_escaping_prevents_turn_marker_injection(turns):
    formatted = "".join(
        render_turn(header(role) + escape(text)) for role, text in turns
    )
    assert parse_turns(formatted) == turns
    assert formatted.count(TURN_START) == formatted.count(TURN_END) == len(turns)


@pytest.mark.parametrize(
    "budget", [WindowBudget(120, 2, 50, 16), WindowBudget(90, 0, 0, 5), WindowBudget()]
)
def test_windows_cover_all_turns_and_apply_loss_once_per_assistant_turn(
    spark, tokenizer, budget
):
    turns_by_conv = defaultdict(list)
    windows_by_conv = defaultdict(list)
    for conv_id, turn, role, text in make_conversations():
        turns_by_conv[conv_id].append((turn is None, turn, role or "", text or ""))
    turns = with_conflicting_columns(
        frame(spark, make_conversations(), SCHEMA), "section", "position", "last"
    )
    for window in format_conversations(turns, budget).orderBy("first_turn").collect():
        windows_by_conv[window.conv_id].append(window)
    assert windows_by_conv.keys() == turns_by_conv.keys()

    for conv_id, windows in windows_by_conv.items():
        expected_turns, all_targets, position = (
            [turn[2:] for turn in sorted(turns_by_conv[conv_id])],
            [],
            0,
        )
        for window in windows:
            system_turns = (
                expected_turns[:1]
                if position and expected_turns[0][0] == "system"
                else []
            )
            n_history = window.n_repeated_turns - len(system_turns)
            assert (
                0 <= n_history <= budget.history_turns and window.first_turn == position
            )
            position += window.n_new_turns
            assert (
                parse_turns(window.text)
                == system_turns
                + expected_turns[window.first_turn - n_history : position]
            )

            assert len(window.input_ids) == len(window.loss_mask) == window.n_tokens
            assert window.over_budget == (window.n_tokens > budget.tokens)
            assert not window.over_budget or (window.n_new_turns, n_history) == (1, 0)
            targets = [window.text[start:end] for start, end in window.loss_spans]
            target_ids = list(compress(window.input_ids, window.loss_mask))
            assert target_ids.count(tokenizer.get_vocab_size() + 1) == len(targets)
            assert tokenizer.decode(target_ids) == "".join(targets)
            all_targets += map(unescape, targets)
        assert position == len(expected_turns)
        assert all_targets == [
            text for role, text in expected_turns if role == "assistant"
        ]


def test_windows_are_filled_up_to_token_budget(spark):
    # Each turn has ten tokens: two markers, two newlines, one role token and five text tokens.
    turns = frame(
        spark,
        [(1, n, "user" if n else "system", "a b c d e") for n in range(10)],
        SCHEMA,
    )
    windows = format_conversations(
        turns, WindowBudget(50, history_turns=2, history_tokens=19)
    )
    spans = windows.select(
        "first_turn", "n_repeated_turns", "n_new_turns", "n_tokens"
    ).collect()
    assert sorted(spans) == [(0, 0, 5, 50), (5, 2, 3, 50), (8, 2, 2, 40)]


def test_unsplit_conversation_windows_are_contiguous_in_one_partition(spark):
    turns = frame(spark, make_conversations(), SCHEMA)
    windows = format_conversations(turns, WindowBudget(120, 2, 50, section_turns=32))
    assert {window.conv_id for window in windows.where("is_split").collect()} == {
        7,
        8,
        9,
        None,
    }

    unsplit_windows = windows.where("NOT is_split")
    assert get_executed_plan(unsplit_windows).count("MapInArrow") == 1
    rows = unsplit_windows.select(
        "conv_id", F.spark_partition_id(), "first_turn"
    ).collect()
    groups = [list(group) for _, group in groupby(rows, lambda row: row[:2])]
    assert sorted(group[0].conv_id for group in groups) == [*range(7), 20, 21, 22]
    assert all(group == sorted(group) for group in groups)


def test_empty_input_returns_no_windows(spark):
    assert format_conversations(frame(spark, [], SCHEMA)).collect() == []


def test_cli_formats_sample_corpus(spark, corpus, tmp_path):
    main(
        [
            "chat_windows",
            "--data",
            str(corpus),
            "--save",
            str(tmp_path / "windows.parquet"),
        ]
    )
    windows = stored(tmp_path, "windows")
    assert sum(window["n_new_turns"] for window in windows) == len(
        stored(corpus, "conversations")
    )
    assert not any(window["over_budget"] for window in windows)
