"""Split conversations on turn boundaries into training windows that fit a token budget.

Window boundaries come from prefix sums of per-turn token counts. Every window repeats the
conversation's system turn and some recent history as context. Only new turns are training targets,
so each assistant response contributes to the loss exactly once.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate, groupby, islice, pairwise
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from garimpo.errors import ConfigurationError
from garimpo.llm.batches import Batches, rows_to_batch, split_batches
from garimpo.llm.chat_template import TURN_START, escape, header, render_turn
from garimpo.llm.corpus import read_table, tune_session
from garimpo.llm.tokenizer import Encoder
from garimpo.operators.keyed import broadcast_if_small
from garimpo.operators.ordering import number_rows
from garimpo.sources.files import PathLike
from garimpo.sources.scratch import materialize

_TURN_ORDER = ("turn IS NULL", "turn", "role", "text")
_WINDOWS_PER_BATCH = 256

_WINDOW_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "first_turn": pa.int64(),
        "n_repeated_turns": pa.int32(),
        "n_new_turns": pa.int32(),
        "n_tokens": pa.int64(),
        "text": pa.string(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "input_ids": pa.list_(pa.int32()),
        "loss_mask": pa.list_(pa.bool_()),
    }
)


@dataclass(frozen=True)
class WindowBudget:
    """Size limits for a window and its repeated history.

    Conversations are split into sections of ``section_turns`` turns that tasks process
    independently. Each section starts a new window, with the usual system turn and history.
    """

    tokens: int = 2048
    history_turns: int = 2
    history_tokens: int = 512
    section_turns: int = 1024


DEFAULT_BUDGET = WindowBudget()


class _Turn(NamedTuple):
    conv_id: int | None
    section: int
    is_context: bool
    role: str
    header: str
    text: str
    ids: np.ndarray
    target: np.ndarray


def chat_windows(
    spark: SparkSession,
    data_dir: PathLike,
    *,
    budget: WindowBudget = DEFAULT_BUDGET,
    tokenizer: PathLike | None = None,
) -> DataFrame:
    """Convert all conversations to training windows with token IDs and loss masks."""
    return format_conversations(
        read_table(spark, data_dir, "conversations"), budget, tokenizer
    )


def format_conversations(
    turns_df: DataFrame,
    budget: WindowBudget = DEFAULT_BUDGET,
    tokenizer: PathLike | None = None,
) -> DataFrame:
    """Build one row per window from turns with ``conv_id``, ``turn``, ``role`` and ``text``.

    A window has ``n_repeated_turns`` context turns followed by ``n_new_turns`` new turns, which
    start at the zero-based position ``first_turn``. ``loss_spans`` holds the code point ranges of
    new assistant responses in ``text``. ``loss_mask`` selects the same responses in ``input_ids``,
    including their end-of-turn tokens. The start-of-turn and end-of-turn special tokens use the
    first two IDs after the tokenizer's vocabulary.

    ``is_split`` flags multi-section conversations, which are distributed across tasks. The windows
    of any other conversation are contiguous and ordered within one partition, so they can be read
    together without another shuffle.

    Turns are never truncated: one that does not fit alongside the system turn gets a window flagged
    ``over_budget``. A null role or text is treated as empty. Null turn numbers sort last, ties are
    broken by role and text, and duplicate rows are kept as separate turns. Rows with a null
    ``conv_id`` form one conversation. Other columns are ignored, and empty input returns no rows.
    """
    if budget.tokens < 1 or not 0 <= budget.history_turns < budget.section_turns:
        raise ConfigurationError(
            "A window needs tokens, and its history must fit into a section"
        )
    tune_session(turns_df.sparkSession)
    encoder = Encoder(turns_df.sparkSession, tokenizer)

    def build_window_batches(batches: Batches) -> Batches:
        sections = groupby(
            _encode_turns(batches, encoder), attrgetter("conv_id", "section")
        )
        rows = (
            row for _, section in sections for row in _windows(list(section), budget)
        )
        while batch_rows := list(islice(rows, _WINDOWS_PER_BATCH)):
            yield rows_to_batch(batch_rows, _WINDOW_SCHEMA)

    # Use one union branch per ``is_split`` value so that a filter on it prunes the other branch.
    branches = [
        sections_df.selectExpr("*", "turn IS NULL AS is_unnumbered")
        .repartition("conv_id", "section")
        .sortWithinPartitions(
            "conv_id", "section", "position", "is_unnumbered", *_TURN_ORDER[1:]
        )
        .mapInArrow(build_window_batches, from_arrow_schema(_WINDOW_SCHEMA))
        .selectExpr(
            "*",
            f"n_tokens > {budget.tokens:d} AS over_budget",
            f"{is_split} AS is_split",
        )
        for is_split, sections_df in _split_into_sections(turns_df, budget).items()
    ]
    return reduce(DataFrame.union, branches)


def _split_into_sections(
    turns_df: DataFrame, budget: WindowBudget
) -> dict[bool, DataFrame]:
    """Assign each turn a ``section``, keying the result by whether its conversation was split.

    Sections after the first also get copies of the turns they need as context.
    """
    section_size = budget.section_turns
    turns_df = turns_df.selectExpr(
        "bigint(conv_id) AS conv_id",
        "turn",
        "coalesce(role, '') AS role",
        "coalesce(text, '') AS text",
    )
    unsplit_exprs = ("*", "0L AS position", "0L AS section", "false AS is_context")
    counts_df = turns_df.groupBy("conv_id").count().where(f"count > {section_size}")
    long_convs_df = materialize(
        counts_df.selectExpr(
            "conv_id AS long_id", f"(count - 1) div {section_size} AS last"
        )
    )
    if not (n_long_convs := long_convs_df.count()):
        return {False: turns_df.selectExpr(*unsplit_exprs)}

    join_condition = turns_df["conv_id"].eqNullSafe(long_convs_df["long_id"])
    long_convs_df = broadcast_if_small(long_convs_df, n_long_convs)
    first_section = f"(position - 1) div {section_size}"
    last_section = f"""CASE
        WHEN position = 1 AND role = 'system' THEN last
        ELSE least((position - 1 + {budget.history_turns}) div {section_size}, last)
    END"""
    split_df = (
        number_rows(
            turns_df.join(long_convs_df, join_condition),
            _TURN_ORDER,
            ["conv_id"],
            "position",
        )
        .selectExpr(
            "*", f"explode(sequence({first_section}, {last_section})) AS section"
        )
        .selectExpr(
            *turns_df.columns,
            "position",
            "section",
            f"section > {first_section} AS is_context",
        )
    )
    return {
        False: turns_df.join(long_convs_df, join_condition, "anti").selectExpr(
            *unsplit_exprs
        ),
        True: split_df,
    }


def _encode_turns(batches: Batches, encoder: Encoder) -> Iterator[_Turn]:
    prefix_ids = [encoder.vocabulary_size]
    suffix_ids = [
        encoder.vocabulary_size + 1,
        *encoder.encode(pa.array(["\n"]))[0].tolist(),
    ]
    for batch in split_batches(batches):
        rows = zip(
            *batch.select(["conv_id", "section", "is_context", "role"])
            .to_pydict()
            .values()
        )
        headers = list(map(header, batch["role"].to_pylist()))
        texts = list(map(escape, batch["text"].to_pylist()))
        # Encode headers and texts separately so that no token spans a loss mask boundary.
        token_ids, offsets = encoder.encode(
            pa.array(headers + texts, pa.large_string())
        )
        segments = [token_ids[start:end] for start, end in pairwise(offsets.tolist())]
        encoded = zip(segments[: len(batch)], segments[len(batch) :])
        for row, turn_header, text, (header_ids, text_ids) in zip(
            rows, headers, texts, encoded
        ):
            turn_ids = np.concatenate(
                [prefix_ids, header_ids, text_ids, suffix_ids]
            ).astype(np.int32)
            loss_mask = np.zeros(len(turn_ids), bool)
            loss_mask[1 + len(header_ids) :][: len(text_ids) + 1] = (
                row[-1] == "assistant"
            )
            yield _Turn(*row, turn_header, text, turn_ids, loss_mask)


def _windows(turns: list[_Turn], budget: WindowBudget) -> Iterator[tuple]:
    """Yield the windows of one section. Context turns must come first in ``turns``."""
    offsets = [0, *accumulate(len(turn.ids) for turn in turns)]
    n_context = sum(turn.is_context for turn in turns)
    # A later section starts with the system turn only if its context exceeds ``history_turns``.
    has_first_turn = not turns[0].section or n_context > budget.history_turns
    has_system = has_first_turn and turns[0].role == "system"

    start = n_context
    while start < len(turns):
        n_system = int(has_system and start > 0)
        available_tokens = budget.tokens - offsets[n_system]
        history_budget = min(
            budget.history_tokens, available_tokens - len(turns[start].ids)
        )
        min_history_start = max(n_system, start - budget.history_turns)
        history_start = bisect_left(
            offsets, offsets[start] - history_budget, min_history_start, start
        )
        end = max(
            bisect_right(offsets, offsets[history_start] + available_tokens) - 1,
            start + 1,
        )
        first_turn = turns[0].section * budget.section_turns + start - n_context
        yield _window(
            first_turn, turns[:n_system] + turns[history_start:start], turns[start:end]
        )
        start = end


def _window(
    first_turn: int, context_turns: list[_Turn], new_turns: list[_Turn]
) -> tuple:
    rendered = [
        render_turn(turn.header + turn.text) for turn in context_turns + new_turns
    ]
    char_offsets = [0, *accumulate(map(len, rendered))][len(context_turns) :]
    loss_spans = []
    for start, turn in zip(char_offsets, new_turns):
        if turn.role == "assistant":
            text_start = start + len(TURN_START) + len(turn.header)
            loss_spans.append((text_start, text_start + len(turn.text)))
    input_ids = np.concatenate([turn.ids for turn in context_turns + new_turns])
    loss_mask = np.concatenate([turn.target for turn in context_turns + new_turns])
    loss_mask[: sum(len(turn.ids) for turn in context_turns)] = False
    counts = len(context_turns), len(new_turns), len(input_ids)
    return (
        new_turns[0].conv_id,
        first_turn,
        *counts,
        "".join(rendered),
        loss_spans,
        input_ids,
        loss_mask,
    )
