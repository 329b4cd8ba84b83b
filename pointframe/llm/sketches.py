"""Shingle sets, bottom-k sketches and pairwise similarity checks within a bounded-size block."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np
import xxhash

from pointframe.llm.texts import (
    TextBatch,
    hash_spans,
    hash_windows,
    offsets,
    segment_ids,
)

_NO_VALUE = np.iinfo(np.int64).max


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate settings. Texts are similar if their word shingle sets have Jaccard similarity >= ``threshold``.

    Each shingle is hashed once, and a text's sketch is its ``sketch_size`` smallest hashes. Sketches only prune
    candidate pairs; ``miss_chance`` bounds the false negative rate for a pair exactly at the threshold.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    sketch_size: int = 96
    miss_chance: float = 1e-7

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "The threshold must be above 0 and at most 1, and a shingle needs a word"
            )
        if self.least_agreement < 1:
            raise ValueError(
                f"Sketches of {self.sketch_size} values are too small for this threshold"
            )

    @cached_property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    @cached_property
    def least_agreement(self) -> int:
        """Minimum number of values two similar texts must share in a full union sketch, from the binomial tail."""
        n, p = self.sketch_size, self._ratio
        probabilities = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(tail <= self.miss_chance for tail in accumulate(probabilities))

    def least_overlap(self, set_sizes: np.ndarray) -> np.ndarray:
        """Return, for each set size, the minimum overlap between the set's sketch and that of any similar set."""
        numerator, denominator = self._ratio.as_integer_ratio()
        small_union_overlap = -(-set_sizes * numerator // denominator)
        max_unshared = set_sizes * (denominator - numerator) // numerator
        return np.minimum(
            small_union_overlap,
            np.maximum(self.least_agreement, self.sketch_size - max_unshared),
        )

    def shingle_sets(self, texts: Sequence[str]) -> list[np.ndarray]:
        """Return each text's distinct shingle hashes, sorted ascending. A text shorter than a shingle counts as one."""
        batch = TextBatch(texts)
        width = self.shingle_words
        starts, ends = batch.words()
        is_upper = batch.points - np.uint32(ord("A")) < 26
        word_hashes = hash_spans(
            batch.points + is_upper * np.uint8(ord("a") - ord("A")), starts, ends
        )
        window_hashes = hash_windows(word_hashes, width)
        sets = []
        for start, end in pairwise(batch.split(starts).tolist()):
            is_short = end - start < width
            shingles = (
                hash_windows(word_hashes[start:end], max(end - start, 1))
                if is_short
                else window_hashes[start : end - width + 1]
            )
            shingles = np.sort(shingles.view(np.int64))
            sets.append(
                np.concatenate(
                    [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
                )
            )
        return sets

    def estimates(self, sketch: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Estimate the Jaccard similarity of ``sketch`` to each padded row of ``candidates`` via their union sketch."""
        n_smaller = np.searchsorted(sketch, candidates)
        is_shared = sketch.take(n_smaller, mode="clip") == candidates
        union_rank = n_smaller + np.cumsum(~is_shared, axis=1)
        union_size = len(sketch) + ((candidates != _NO_VALUE) & ~is_shared).sum(axis=1)
        return (is_shared & (union_rank < self.sketch_size)).sum(axis=1) / np.minimum(
            union_size, self.sketch_size
        )

    def spanning_links(
        self,
        sets: list[np.ndarray],
        index_keys: list[np.ndarray],
        components: np.ndarray,
        sides: np.ndarray,
    ) -> Iterator[tuple[int, int]]:
        """Yield the spanning forest edges needed to connect all similar sets.

        A pair is a candidate if it shares an inverted index key in ``index_keys``, differs in ``sides`` and isn't
        already connected. It must then pass the sketch estimate, followed by an exact Jaccard check on the full sets.
        """
        numerator, denominator = self._ratio.as_integer_ratio()
        sizes = np.array([len(values) for values in sets])
        components = components.copy()
        key_bitsets = _shared_value_bitsets(index_keys)
        shingle_bitsets = _shared_value_bitsets(sets)
        sketches = np.full((len(sets), self.sketch_size), _NO_VALUE)
        for sketch, values in zip(sketches, sets):
            sketch[: len(values)] = values[: self.sketch_size]
        for i in range(1, len(sets)):
            candidates = np.flatnonzero(
                (components[:i] != components[i]) & (sides[:i] != sides[i])
            )
            candidates = candidates[
                (key_bitsets[candidates] & key_bitsets[i]).any(axis=1)
            ]
            if not len(candidates):
                continue
            estimates = self.estimates(
                sets[i][: self.sketch_size], sketches[candidates]
            )
            candidates = candidates[
                estimates >= self.least_agreement / self.sketch_size
            ]
            overlaps = np.bitwise_count(
                shingle_bitsets[candidates] & shingle_bitsets[i]
            ).sum(axis=1, dtype=np.int64)
            candidates = candidates[
                denominator * overlaps
                >= numerator * (sizes[i] + sizes[candidates] - overlaps)
            ]
            matched_components, first_indices = np.unique(
                components[candidates], return_index=True
            )
            components[np.isin(components, matched_components)] = components[i]
            yield from ((i, j) for j in candidates[first_indices])


def set_digest(values: np.ndarray) -> bytes:
    """Return a 128-bit digest that identifies a shingle set."""
    return xxhash.xxh3_128_digest(values.tobytes())


def _shared_value_bitsets(sets: list[np.ndarray]) -> np.ndarray:
    """Encode each set as a bitset row, with one bit per value that appears in at least two sets."""
    _, inverse, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    bit_positions = offsets(counts > 1)
    is_shared = counts[inverse] > 1
    rows = segment_ids(offsets([len(values) for values in sets]))[is_shared]
    bits = bit_positions[inverse[is_shared]]
    bitsets = np.zeros((len(sets), bit_positions[-1] // 64 + 1), np.uint64)
    np.add.at(
        bitsets.reshape(-1),
        rows * bitsets.shape[1] + bits // 64,
        np.uint64(1) << (bits % 64).astype(np.uint64),
    )
    return bitsets
