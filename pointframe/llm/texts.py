"""Vectorized word and token extraction for batches of texts, using offset arrays and 64-bit hashes."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Sequence
from functools import cache

import numpy as np
import xxhash

SPACE, LETTER, DIGIT, SYMBOL, IDEOGRAPH = range(5)

# Kana and Han, which are written without spaces between words.
_IDEOGRAPH_RANGES = ((0x3041, 0x3100), (0x3400, 0xA000), (0x20000, 0x323B0))
_MULTIPLIER = 0x9E3779B97F4A7C15
_HASH_BLOCK = 1 << 16
_LONG_SPAN = 128


class TextBatch:
    """Newline-terminated texts concatenated into one array of code ``points``. Text i starts at ``bounds[i]``."""

    def __init__(self, texts: Sequence[str]):
        self.points = np.frombuffer(
            "\n".join([*texts, ""]).encode("utf-32-le"), np.uint32
        )
        self.bounds = offsets([len(text) + 1 for text in texts])

    def split(self, positions: np.ndarray) -> np.ndarray:
        """Return the offsets that split the sorted ``positions`` by text, including the final end offset."""
        return np.searchsorted(positions, self.bounds)

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of words delimited by ASCII whitespace."""
        is_word = (self.points != 0x20) & (self.points - np.uint32(0x09) > 0x0D - 0x09)
        boundaries = np.flatnonzero(np.diff(is_word, prepend=False))
        return boundaries[::2].copy(), boundaries[1::2].copy()


def offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the cumulative sums of ``lengths`` with a leading 0."""
    prefix_sums = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=prefix_sums[1:])
    return prefix_sums


def segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment offsets in ``bounds``."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the integer ``values`` within each segment defined by ``bounds``."""
    return np.diff(offsets(values)[bounds])


def _all_characters() -> np.ndarray:
    return np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")


@cache
def class_table() -> np.ndarray:
    """Return a lookup table from code point to character class. Combining marks count as letters."""
    characters = _all_characters()
    classes = np.full(len(characters), SYMBOL, np.uint8)
    classes[np.strings.isspace(characters)] = SPACE
    classes[np.strings.isdecimal(characters)] = DIGIT
    classes[np.strings.isalpha(characters)] = LETTER
    classes[
        [
            code_point
            for code_point in range(0x10000)
            if unicodedata.category(chr(code_point))[0] == "M"
        ]
    ] = LETTER
    for start, end in _IDEOGRAPH_RANGES:
        classes[start:end] = IDEOGRAPH
    return classes


@cache
def lower_table() -> np.ndarray:
    """Return a lookup table from each code point to its lowercase form."""
    characters = _all_characters()
    uppercase = np.flatnonzero(np.strings.istitle(characters))
    lowercase = characters.view(np.uint32)
    lowercase[uppercase] = [ord(chr(code_point).lower()[0]) for code_point in uppercase]
    return lowercase


def token_spans(classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of same-class runs, excluding whitespace. Each ideograph is its own token."""
    boundaries = np.flatnonzero(
        (np.diff(classes, prepend=np.uint8(SPACE)) != 0) | (classes == IDEOGRAPH)
    )
    token_indices = np.flatnonzero(classes[boundaries] != SPACE)
    return boundaries[token_indices], boundaries[token_indices + 1]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a uint64 bijection in which every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


@cache
def _powers(base: int) -> np.ndarray:
    return np.cumprod(np.full(_HASH_BLOCK + _LONG_SPAN, base, np.uint64))


def hash_spans(
    code_points: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return a uint64 content hash for each span. Spans must be in ascending order.

    Uses a polynomial hash computed from prefix sums. Long spans fall back to xxHash because polynomial hashes
    modulo 2^64 have known collisions on them. So do spans longer than two characters that end in NUL: a trailing
    NUL contributes only to the length, which has the same weight as the second character.
    """
    powers = _powers(_MULTIPLIER)
    inv_powers = _powers(pow(_MULTIPLIER, -1, 1 << 64))
    hashes = (ends - starts).astype(np.uint64)
    fallback_spans = np.flatnonzero(
        (hashes > _LONG_SPAN) | ((hashes > 2) & (code_points.take(ends - 1) == 0))
    )
    sums = np.zeros(len(powers) + 1, np.uint64)
    for offset in range(0, len(code_points), _HASH_BLOCK):
        block = code_points[offset : offset + len(powers)]
        np.cumsum(block * powers[: len(block)], out=sums[1 : len(block) + 1])
        in_block = slice(*np.searchsorted(starts, [offset, offset + _HASH_BLOCK]))
        rel_starts = starts[in_block] - offset
        hashes[in_block] += (
            sums.take(ends[in_block] - offset, mode="clip") - sums[rel_starts]
        ) * inv_powers[rel_starts + 1]
    for span in fallback_spans:
        hashes[span] = xxhash.xxh3_64_intdigest(
            code_points[starts[span] : ends[span]].tobytes()
        )
    return mix64(hashes)


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every complete sliding window of ``width`` elements."""
    n_windows = max(len(hashes) - width + 1, 0)
    window_hashes = hashes[:n_windows].copy()
    for offset in range(1, width):
        window_hashes *= _MULTIPLIER
        window_hashes += hashes[offset : offset + n_windows]
    return mix64(window_hashes)


def window_starts(text_ids: np.ndarray, width: int) -> np.ndarray:
    """Return the start positions of windows of ``width`` elements that lie within a single text."""
    end_text_ids = text_ids[width - 1 :]
    return np.flatnonzero(text_ids[: len(end_text_ids)] == end_text_ids)
