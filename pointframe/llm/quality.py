"""Filter out low-quality text by compression ratio.

Prose of a given length and script compresses predictably. Repetitive text compresses far more, and random or encoded
data far less. Fixed-size chunks are also checked, since the two effects can cancel out over a whole document.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame

from pointframe.llm.batches import ColumnBatch, with_text_metrics
from pointframe.llm.frames import get_unique_column_name
from pointframe.llm.texts import (
    TextBatch,
    hash_spans,
    hash_windows,
    offsets,
    segment_ids,
    segment_sums,
    window_starts,
)

MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEAT_PERCENT = 20
SYMBOLS = b"#*$%&|<>"

# Length in bytes, then the minimum and maximum compression ratio (compressed / original) for prose of that length.
# The ranges allow for two-byte scripts, which compress better than Latin, and for ideographs, which compress worse.
PROSE_BANDS = (
    (32, 0.70, 1.50),
    (128, 0.45, 1.15),
    (512, 0.33, 0.90),
    (2048, 0.25, 0.74),
    (8192, 0.20, 0.68),
    (65536, 0.15, 0.62),
)

# Length in bytes, then the maximum compression ratio for prose in ASCII, accented Latin and other two-byte scripts.
# Ideographs and mixed scripts need the full range in PROSE_BANDS.
SCRIPT_CEILINGS = (
    (32, 1.50, 1.50, 1.50),
    (128, 1.08, 1.10, 1.10),
    (192, 0.94, 1.02, 1.00),
    (256, 0.88, 0.94, 0.92),
    (512, 0.77, 0.82, 0.79),
    (1024, 0.67, 0.72, 0.67),
    (2048, 0.59, 0.64, 0.57),
    (8192, 0.53, 0.56, 0.47),
    (65536, 0.50, 0.52, 0.43),
)

_MAX_FOREIGN_SHARE = 0.02
_MIN_TWO_BYTE_SHARE = 0.7
_MIN_LETTERS = 80

_COLUMNS = """
    n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,
    base_failed boolean, kept boolean, compression_ratio double, odd_chunk_share double, reason string"""


def _count_bytes(texts: list[bytes]) -> np.ndarray:
    counts = [
        np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in texts
    ]
    return np.array(counts, float).reshape(-1, 256)


def _detect_scripts(byte_counts: np.ndarray, lengths: np.ndarray) -> list[np.ndarray]:
    """Return a mask of matching texts for each script in ``SCRIPT_CEILINGS``, based on UTF-8 lead bytes."""
    n_ascii = byte_counts[:, :0x80].sum(axis=1)
    n_accented = 2 * byte_counts[:, 0xC2:0xCD].sum(axis=1)
    n_two_byte = 2 * byte_counts[:, 0xCD:0xE0].sum(axis=1)
    min_bytes = (1 - _MAX_FOREIGN_SHARE) * lengths
    return [
        n_ascii >= min_bytes,
        n_ascii + n_accented >= min_bytes,
        n_two_byte >= _MIN_TWO_BYTE_SHARE * lengths,
    ]


def _has_uniform_letter_frequencies(
    byte_counts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Flag texts that consist mostly of ASCII letters with a near-uniform distribution.

    Below about 2 KB, random letters compress as well as prose simply because the alphabet is small. However, their
    index of coincidence is 0.038, versus 0.055 or more for prose. Texts with fewer letters get a wider margin.
    """
    letter_counts = (
        byte_counts[:, ord("a") : ord("z") + 1]
        + byte_counts[:, ord("A") : ord("Z") + 1]
    )
    total = np.maximum(letter_counts.sum(axis=1), 2)
    coincidence_index = (letter_counts * (letter_counts - 1)).sum(axis=1) / (
        total * (total - 1)
    )
    return (
        (total >= _MIN_LETTERS)
        & (2 * total > lengths)
        & (coincidence_index < 0.051 - 0.85 / total)
    )


@dataclass(frozen=True)
class CompressionBands:
    """Accepted zstandard compression ratios: within ``limits`` and at most the script's maximum in ``ceilings``.

    Both thresholds are interpolated over log length.
    """

    limits: tuple[tuple[int, float, float], ...] = PROSE_BANDS
    chunk_bytes: int = 2048
    max_odd_chunk_share: float = 0.3
    level: int = 3
    ceilings: tuple[tuple[int, float, float, float], ...] = SCRIPT_CEILINGS

    def judge(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return compression ratios and masks of texts too repetitive and too random for their length and script."""
        compress = zstandard.ZstdCompressor(
            level=self.level, write_content_size=False
        ).compress
        lengths = np.array([len(text) or 1 for text in texts])
        ratios = (
            np.array([len(compress(text)) if text else 1 for text in texts]) / lengths
        )

        def interpolate_limits(
            table: tuple[tuple[float, ...], ...],
        ) -> list[np.ndarray]:
            breakpoints, *limits = np.transpose(table)
            return [
                np.interp(np.log(lengths), np.log(breakpoints), limit)
                for limit in limits
            ]

        byte_counts, (min_ratios, max_ratios) = _count_bytes(texts), interpolate_limits(
            self.limits
        )
        max_ratios = np.minimum(
            max_ratios,
            np.select(
                _detect_scripts(byte_counts, lengths),
                interpolate_limits(self.ceilings),
                np.inf,
            ),
        )
        return (
            ratios,
            ratios < min_ratios,
            (ratios > max_ratios)
            | _has_uniform_letter_frequencies(byte_counts, lengths),
        )

    def odd_chunk_shares(self, texts: list[bytes]) -> np.ndarray:
        """Return the fraction of each text's bytes that fall in outlier chunks (too repetitive or too random)."""
        chunk_size = self.chunk_bytes
        lengths = np.array([len(text) for text in texts])
        chunks = [
            text[start : start + chunk_size]
            for text in texts
            for start in range(0, len(text), chunk_size)
        ]
        _, too_repetitive, too_random = self.judge(chunks)
        outlier_bytes = np.array([len(chunk) for chunk in chunks], np.int64) * (
            too_repetitive | too_random
        )
        return segment_sums(
            outlier_bytes, offsets(-(-lengths // chunk_size))
        ) / np.maximum(lengths, 1)


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(word_hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    text_ids = segment_ids(bounds)
    starts = window_starts(text_ids, REPEAT_WINDOW)
    window_hashes = hash_windows(word_hashes, REPEAT_WINDOW)[starts] + text_ids[
        starts
    ].astype(np.uint64)
    repeated_starts = starts[pd.Index(window_hashes).duplicated(keep=False)]
    is_repeated = np.zeros(len(word_hashes), bool)
    for offset in range(REPEAT_WINDOW):
        is_repeated[repeated_starts + offset] = True
    return segment_sums(is_repeated, bounds)


def _compute_quality_metrics(texts: list[str], bands: CompressionBands) -> ColumnBatch:
    batch = TextBatch(texts)
    encoded = [text.encode() for text in texts]
    starts, ends = batch.words()
    bounds = batch.split(starts)
    n_words = np.diff(bounds)
    n_repeat_words = _count_repeated_words(
        hash_spans(batch.points, starts, ends), bounds
    )
    ratios, too_repetitive, too_random = bands.judge(encoded)
    outlier_fractions = bands.odd_chunk_shares(encoded)
    failures = {
        "too_short": n_words < MIN_WORDS,
        "repeated_phrases": 100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words,
        "repetitive": too_repetitive,
        "incompressible": too_random,
        "odd_chunks": outlier_fractions > bands.max_odd_chunk_share,
    }
    return {
        "n_words": n_words,
        "word_chars": segment_sums(ends - starts, bounds),
        "n_symbols": [
            len(text) - len(text.translate(None, SYMBOLS)) for text in encoded
        ],
        "n_dup_lines": [_count_duplicate_lines(text) for text in encoded],
        "n_repeat_words": n_repeat_words,
        "base_failed": failures["too_short"] | failures["repeated_phrases"],
        "kept": ~np.any(list(failures.values()), axis=0),
        "compression_ratio": ratios,
        "odd_chunk_share": outlier_fractions,
        "reason": np.select(list(failures.values()), list(failures), None),
    }


def with_quality(
    docs: DataFrame, bands: CompressionBands = CompressionBands()
) -> DataFrame:
    """Add word and repetition counts, compression ratios and the ``kept`` flag, without a shuffle.

    Words are split on ASCII whitespace. ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and
    ``n_repeat_words`` counts words in five-word windows that occur more than once. ``base_failed`` flags texts with
    fewer than ten words or more than 20% repeated words; ``reason`` names the first rule that failed.

    Each row is evaluated independently on its full text, so duplicate rows get identical results. Null text is treated
    as empty: all counts 0, ratio 1, too short. Other columns pass through unless an output column replaces them.
    """
    return with_text_metrics(
        docs, lambda texts: _compute_quality_metrics(texts, bands), _COLUMNS
    )


def drop_low_quality(
    docs: DataFrame, bands: CompressionBands = CompressionBands()
) -> DataFrame:
    """Return the rows that pass the ``with_quality`` checks, with their original columns unchanged."""
    kept_col = get_unique_column_name(docs, "kept")
    flagged_docs = with_text_metrics(
        docs,
        lambda texts: {kept_col: _compute_quality_metrics(texts, bands)["kept"]},
        f"{kept_col} boolean",
    )
    return flagged_docs.where(kept_col).drop(kept_col)
