"""Format conversations as training windows that fit a token budget.

Spans of whole turns are selected using prefix sums of token counts. Each window starts with the system turn and
recent history. Repeated turns are context only, so the loss mask covers each assistant response exactly once.
"""

from __future__ import annotations

import os
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, batched, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id, struct

from pointframe.llm.batches import ColumnBatch, map_batches, iter_text_slices
from pointframe.llm.frames import broadcast_if_small
from pointframe.llm.tokenizer import load_tokenizer, broadcast_tokenizer
from pointframe.operators.ranking import with_sort_rank
from pointframe.runtime import materialize

SYSTEM, ASSISTANT = "system", "assistant"
OPEN_TURN = "<turn>"
OPEN_TEXT = "<text>"
CLOSE_TURN = "</turn>\n"

_ESCAPE_PATTERN = re.compile(r"\\|<(?=/?turn>|text>|\|)")
_TURN_SORT_COLUMNS = ("is_unnumbered", "turn", "role", "text")
_WINDOWS_PER_BATCH = 256


def escape(text: str) -> str:
    """Escape backslashes, markers and special tokens (``<|...|>``) with a backslash after their first character."""
    return _ESCAPE_PATTERN.sub(r"\g<0>\\", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return re.sub(r"\\(.)", r"\1", text)


def render_turn(role: str, text: str) -> str:
    """Render one turn with the chat template."""
    return f"{OPEN_TURN}{escape(role)}{OPEN_TEXT}{escape(text)}{CLOSE_TURN}"


def parse_turns(window: str) -> list[tuple[str, str]]:
    """Parse a formatted window into one ``(role, text)`` pair per turn."""
    turns = (
        turn.removeprefix(OPEN_TURN).split(OPEN_TEXT)
        for turn in window.split(CLOSE_TURN)[:-1]
    )
    return [(unescape(role), unescape(text)) for role, text in turns]


@dataclass(frozen=True)
class WindowBudget:
    """Window size limits: ``tokens`` in total, with history capped at ``history_turns`` and ``history_tokens``.

    A new window also starts every ``segment_turns`` turns, so very long conversations can be split across tasks.
    """

    tokens: int = 1024
    history_turns: int = 2
    history_tokens: int = 384
    segment_turns: int = 256

    def __post_init__(self):
        if not 0 <= self.history_turns < self.segment_turns:
            raise ValueError("The history must be shorter than a segment")

    def spans(
        self, token_counts: Sequence[int], start: int, has_system: bool
    ) -> Iterator[tuple[list[int], range]]:
        """Yield the indices of each window's context turns and new turns, beginning at turn ``start``."""
        prefix_sums = list(accumulate(token_counts, initial=0))
        while start < len(token_counts):
            system_indices = [0] if has_system and start > 0 else []
            available_tokens = self.tokens - prefix_sums[len(system_indices)]
            min_history_start = bisect_left(
                prefix_sums,
                prefix_sums[start]
                - min(self.history_tokens, available_tokens - token_counts[start]),
                hi=start,
            )
            history_start = max(
                min_history_start, start - self.history_turns, len(system_indices)
            )
            min_end = min(max(start, has_system) + 1, len(token_counts))
            end = max(
                bisect_right(prefix_sums, prefix_sums[history_start] + available_tokens)
                - 1,
                min_end,
            )
            yield [*system_indices, *range(history_start, start)], range(start, end)
            start = end


class _Turn(NamedTuple):
    conv_id: int | None
    segment: int
    conv_turns: int | None
    is_context: bool
    role: str
    rendered: str
    n_tokens: int


class _Window(NamedTuple):
    conv_id: int | None
    conv_turns: int
    first_turn: int
    n_repeated: int
    n_tokens: int
    over_budget: bool
    text: str
    loss_spans: list[tuple[int, int]]


_WINDOW_COLUMNS = """
    conv_id bigint, conv_turns bigint, first_turn bigint, n_repeated int, n_tokens bigint, over_budget boolean,
    text string, loss_spans array<struct<start: int, end: int>>"""


def format_conversations(
    turns: DataFrame,
    budget: WindowBudget = WindowBudget(),
    tokenizer_path: str | os.PathLike | None = None,
) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one row per training window.

    A window's ``text`` contains ``n_repeated`` context turns followed by new turns, starting at index ``first_turn``
    of the conversation's ``conv_turns``. ``loss_spans`` are the code point ranges of the new assistant responses in
    the escaped text. ``n_tokens`` is the sum over turns, each tokenized separately. Turns are never truncated: one
    that doesn't fit alongside the system turn gets a window flagged as ``over_budget``.

    Turns are ordered by ``turn``, nulls last, with ties broken by role and text. Duplicate rows are kept as separate
    turns. A null role or text is treated as empty, and rows with a null ``conv_id`` form one conversation. A system
    turn is repeated in every window only if it comes first. Other columns are ignored, and empty input returns no rows.
    """
    tokenizer_broadcast = broadcast_tokenizer(turns.sparkSession, tokenizer_path)

    def format_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        rendered = _render_turns(batches, tokenizer_broadcast.value)
        segments = (
            list(segment)
            for _, segment in groupby(
                rendered, lambda turn: (turn.conv_id, turn.segment)
            )
        )
        windows = (
            window for segment in segments for window in _build_windows(segment, budget)
        )
        for chunk in batched(windows, _WINDOWS_PER_BATCH):
            yield dict(zip(_Window._fields, zip(*chunk)))

    partitioned = _assign_segments(turns, budget).repartition("conv_id", "segment")
    return map_batches(
        partitioned.sortWithinPartitions("conv_id", "segment", *_TURN_SORT_COLUMNS),
        format_segments,
        _WINDOW_COLUMNS,
    )


def _assign_segments(turns: DataFrame, budget: WindowBudget) -> DataFrame:
    """Assign each turn a ``segment``, and replicate the system turn and history into later segments as context.

    ``conv_turns`` is only set for conversations that span multiple segments.
    """
    turns = turns.selectExpr(
        "bigint(conv_id) AS conv_id",
        "turn IS NULL AS is_unnumbered",
        "turn",
        "coalesce(string(role), '') AS role",
        "coalesce(string(text), '') AS text",
    )
    # Wrap the id in a struct to make the join key null-safe.
    keyed = turns.withColumn("key", struct("conv_id"))
    segment_size = budget.segment_turns
    long_conv_keys = broadcast_if_small(
        materialize(
            keyed.groupBy("key").count().filter(f"count > {segment_size}").select("key")
        )
    )
    short_convs = keyed.join(long_conv_keys, "key", "anti")
    short_convs = short_convs.selectExpr(
        *turns.columns,
        "0L AS segment",
        "bigint(NULL) AS conv_turns",
        "false AS is_context",
    )
    # Add a unique tiebreaker so duplicate rows aren't all ranked in a single task.
    long_convs = materialize(
        keyed.join(long_conv_keys, "key", "semi").withColumn(
            "serial", monotonically_increasing_id()
        )
    )
    last_segment = f"""least((group_size - 1) div {segment_size},
        IF(rank = 0 AND role = '{SYSTEM}', group_size, (rank + {budget.history_turns}) div {segment_size}))"""
    return short_convs.union(
        with_sort_rank(long_convs, ["key"], [*_TURN_SORT_COLUMNS, "serial"], "rank")
        .withColumn(
            "segment",
            expr(f"explode(sequence(rank div {segment_size}, {last_segment}))"),
        )
        .selectExpr(
            *turns.columns,
            "segment",
            "group_size",
            f"segment > rank div {segment_size} AS is_context",
        )
    )


def _render_turns(
    batches: Iterator[pa.RecordBatch], tokenizer_definition: str | bytes
) -> Iterator[_Turn]:
    tokenizer = load_tokenizer(tokenizer_definition)
    for batch in batches:
        for offset, texts in iter_text_slices(batch["text"]):
            *metadata, roles = (
                batch[name].slice(offset, len(texts)).to_pylist()
                for name in _Turn._fields[:5]
            )
            rendered = list(map(render_turn, roles, texts))
            yield from map(
                _Turn, *metadata, roles, rendered, map(len, tokenizer.encode(rendered))
            )


def _build_windows(segment: list[_Turn], budget: WindowBudget) -> Iterator[_Window]:
    head = segment[0]
    n_context = sum(turn.is_context for turn in segment)
    conv_metadata = head.conv_id, head.conv_turns or len(segment)
    has_system = head.role == SYSTEM and (
        head.segment == 0 or n_context > budget.history_turns
    )
    for context_indices, new_indices in budget.spans(
        [turn.n_tokens for turn in segment], n_context, has_system
    ):
        turns = [segment[index] for index in (*context_indices, *new_indices)]
        end_offsets = accumulate(len(turn.rendered) for turn in turns)
        loss_spans = [
            (
                end - len(turn.rendered) + len(OPEN_TURN + ASSISTANT + OPEN_TEXT),
                end - len(CLOSE_TURN),
            )
            for index, (turn, end) in enumerate(zip(turns, end_offsets))
            if index >= len(context_indices) and turn.role == ASSISTANT
        ]
        first_turn = head.segment * budget.segment_turns + new_indices.start - n_context
        n_tokens = sum(turn.n_tokens for turn in turns)
        text = "".join(turn.rendered for turn in turns)
        yield _Window(
            *conv_metadata,
            first_turn,
            len(context_indices),
            n_tokens,
            n_tokens > budget.tokens,
            text,
            loss_spans,
        )
