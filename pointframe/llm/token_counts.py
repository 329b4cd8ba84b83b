"""Compute exact token counts without materializing the tokens.

Texts are split into short chunks, which a counting transducer processes in parallel. A chunk may start mid-word,
in a state that isn't known yet, so it is summarised as a *state map* from each possible entry state to the exit
state and the number of tokens emitted. Map composition is associative, so a parallel prefix scan combines them.
"""

from __future__ import annotations

import json
import os

import numpy as np
from pyspark.sql import DataFrame

from pointframe.llm.batches import ColumnBatch, with_text_metrics
from pointframe.llm.tokenizer import (
    Words,
    is_plain_bpe,
    load_tokenizer,
    read_definition,
    bytes_to_unicode,
)
from pointframe.llm.transducer import (
    START,
    WORD_END,
    CountingTransducer,
    load_transducer,
)

CHUNK_BYTES = 64


def _chunk_boundaries(words: Words) -> np.ndarray:
    """Return split offsets at text boundaries and roughly every ``CHUNK_BYTES``, preferring a nearby word start."""
    targets = np.arange(0, len(words.data), CHUNK_BYTES)
    word_starts = words.word_bounds[
        np.searchsorted(words.word_bounds, targets, side="right") - 1
    ]
    return np.union1d(
        np.where(targets - word_starts < CHUNK_BYTES // 2, word_starts, targets),
        words.text_bounds(),
    )


def _build_transition_tables(
    transducer: CountingTransducer, words: Words, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Build the exit state and token count tables, indexed by chunk and entry state.

    An entry state is the pending text that ends at the chunk's start, so its length identifies it. A chunk that
    starts a word can only have entry length 0. Other chunks are evaluated for every exit length seen in any chunk.
    """
    symbols = words.data.astype(np.int16)
    symbols[words.word_bounds[1:] - 1] += WORD_END
    starts, ends = bounds[:-1], bounds[1:]
    offset_in_word = (
        starts
        - words.word_bounds[
            np.searchsorted(words.word_bounds, starts, side="right") - 1
        ]
    )
    chunks, entry_lengths, states = (
        np.arange(len(starts)),
        np.zeros(len(starts), np.int64),
        np.full(len(starts), START),
    )
    runs, seen_lengths = [], [0]
    while len(chunks):
        states, emitted = transducer.run(symbols, starts[chunks], ends[chunks], states)
        exit_lengths = np.zeros(len(chunks), np.int64)
        exit_lengths[states != START] = [
            len(transducer.pending[state]) for state in states[states != START]
        ]
        runs.append((chunks, entry_lengths, exit_lengths, emitted))
        new_lengths = np.setdiff1d(exit_lengths, seen_lengths)
        seen_lengths = np.union1d(seen_lengths, new_lengths)
        chunks, length_indices = np.nonzero(offset_in_word[:, None] >= new_lengths)
        entry_lengths = new_lengths[length_indices]
        pending = (
            words.data[end - length : end].tobytes()
            for end, length in zip(starts[chunks], entry_lengths)
        )
        states = np.array(
            [transducer.state(bytes_to_unicode(text)) for text in pending], np.int64
        )
    exit_states, counts = np.zeros((2, len(starts), len(seen_lengths)), np.int64)
    for chunks, entry_lengths, exit_lengths, emitted in runs:
        cells = chunks, np.searchsorted(seen_lengths, entry_lengths)
        exit_states[cells], counts[cells] = (
            np.searchsorted(seen_lengths, exit_lengths),
            emitted,
        )
    return exit_states, counts


def prefix_scan(
    exit_states: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the state and cumulative count before each state map and after the last, starting from state 0.

    Composes adjacent pairs of maps in one vectorized step, scans the pairs recursively, then fills in odd positions.
    """
    states, totals = np.zeros((2, len(exit_states) + 1), np.int64)
    if len(exit_states) > 1:
        mid_states = exit_states[:-1:2]
        pair_exit_states = np.take_along_axis(exit_states[1::2], mid_states, axis=1)
        pair_counts = counts[:-1:2] + np.take_along_axis(
            counts[1::2], mid_states, axis=1
        )
        states[::2], totals[::2] = prefix_scan(pair_exit_states, pair_counts)
    even = np.arange(0, len(exit_states), 2)
    states[1::2], totals[1::2] = (
        exit_states[even, states[even]],
        totals[even] + counts[even, states[even]],
    )
    return states, totals


def count_tokens(definition: str, texts: list[str]) -> np.ndarray:
    """Count the tokens in each text using the tokenizer described by the JSON ``definition``."""
    words = load_tokenizer(definition).cut(texts)
    transducer = load_transducer(definition)
    transducer.limit_memory()
    bounds = _chunk_boundaries(words)
    _, totals = prefix_scan(*_build_transition_tables(transducer, words, bounds))
    return np.diff(totals[np.searchsorted(bounds, words.text_bounds())]) + [
        len(tokens) for tokens in words.specials
    ]


def with_token_counts(
    docs: DataFrame, tokenizer_path: str | os.PathLike | None = None
) -> DataFrame:
    """Add ``n_tokens``, matching the tokenizer library's token count for the full text, without a shuffle.

    No special tokens are added; one that appears literally in a text counts as 1. Null and empty texts have 0 tokens.
    Rows are counted independently, including duplicates. An existing ``n_tokens`` is replaced; other columns are kept.
    Requires a byte-level BPE, with or without an end-of-word suffix, as no other kind compiles to this transducer.
    """
    definition = read_definition(tokenizer_path)
    if isinstance(definition, bytes) or not is_plain_bpe(json.loads(definition)):
        raise ValueError(f"{tokenizer_path} is not a byte-level BPE tokenizer")
    broadcast_definition = docs.sparkSession.sparkContext.broadcast(definition)

    def count_batch(texts: list[str]) -> ColumnBatch:
        return {"n_tokens": count_tokens(broadcast_definition.value, texts)}

    return with_text_metrics(docs, count_batch, "n_tokens bigint")
