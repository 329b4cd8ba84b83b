"""Audit formatted chat windows to verify that every turn is preserved and each response is trained on exactly once."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame

from pointframe.llm.batches import SLICE_ROWS, ColumnBatch, map_batches
from pointframe.llm.chat import CLOSE_TURN, parse_turns, unescape
from pointframe.runtime import materialize

BUFFERED_TURNS = 1024

_DIGEST_SCHEMA = """
    conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string,
    formatted_chars bigint, n_windows bigint"""


def _summarise(conv_id: int | None, windows: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    totals = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars", "n_windows"), 0)
    for window in windows:
        text = window["text"]
        new_turns = parse_turns(text)[window["n_repeated"] :]
        targets = "".join(
            unescape(text[span["start"] : span["end"]]) for span in window["loss_spans"]
        )
        turns_hash.update(
            "".join(f"{role}\n{content}\n" for role, content in new_turns).encode()
        )
        loss_hash.update(targets.encode())
        for name, count in zip(totals, (len(new_turns), len(targets), len(text), 1)):
            totals[name] += count
    return {
        "conv_id": conv_id,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
        **totals,
    }


def _group_consecutive_windows(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple, Iterator[dict]]]:
    """Group consecutive windows by conversation id and turn count."""
    return groupby(
        (row for batch in batches for row in batch.to_pylist()),
        itemgetter("conv_id", "conv_turns"),
    )


def _digest_complete_conversations(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict | None, dict | None]]:
    """Yield a digest for each complete, contiguous conversation that fits the buffer; pass other windows through."""
    for (conv_id, conv_turns), windows in _group_consecutive_windows(batches):
        if conv_turns <= BUFFERED_TURNS:
            windows = sorted(windows, key=itemgetter("first_turn"))
            if (
                sum(
                    window["text"].count(CLOSE_TURN) - window["n_repeated"]
                    for window in windows
                )
                == conv_turns
            ):
                yield _summarise(conv_id, windows), None
                continue
        yield from ((None, window) for window in windows)


def _first_pass(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
    for chunk in batched(_digest_complete_conversations(batches), SLICE_ROWS):
        yield dict(zip(("digests", "window"), zip(*chunk)))


def _second_pass(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
    for chunk in batched(
        (
            _summarise(conv_id, windows)
            for (conv_id, _), windows in _group_consecutive_windows(batches)
        ),
        SLICE_ROWS,
    ):
        yield {name: [digests[name] for digests in chunk] for name in chunk[0]}


def compute_conversation_digests(windows: DataFrame) -> DataFrame:
    """Compute one row of digests per conversation, using only the output of ``format_conversations``.

    ``turns_sha256`` hashes the role and text of all ``n_turns`` turns, with a line feed after each field.
    ``loss_sha256`` hashes the ``loss_chars`` unescaped characters covered by the loss mask. Windows may be in any
    order, and only non-contiguous conversations or those over ``BUFFERED_TURNS`` are shuffled. SHA-256 can't be
    parallelised, so each of these is streamed through a single task, one batch of windows at a time.
    """
    projected = windows.select(
        "conv_id", "conv_turns", "first_turn", "n_repeated", "text", "loss_spans"
    )
    schema_ddl = (
        f"digests struct<{_DIGEST_SCHEMA}>, window {projected.schema.simpleString()}"
    )
    partial_results = materialize(map_batches(projected, _first_pass, schema_ddl))
    remaining_windows = (
        partial_results.filter("window IS NOT NULL")
        .select("window.*")
        .repartition("conv_id")
    )
    remaining_digests = map_batches(
        remaining_windows.sortWithinPartitions("conv_id", "first_turn"),
        _second_pass,
        _DIGEST_SCHEMA,
    )
    return (
        partial_results.filter("digests IS NOT NULL")
        .select("digests.*")
        .union(remaining_digests)
    )
