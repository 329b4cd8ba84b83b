"""A Bloom filter of bounded size over 64-bit hashes, built by Spark and probed with NumPy."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, expr, shiftrightunsigned

BITS_PER_ENTRY = 256
MAX_BITS = 1 << 27
_PROBE_SHIFTS = (0, 18, 36)


class BloomFilter:
    """A Bloom filter capped at 16 MiB. Past the cap, false positives increase, but there are never false negatives."""

    def __init__(self, hashes: DataFrame):
        """Build the filter from a materialized DataFrame with a single bigint column."""
        self._mask = (
            min(1 << (BITS_PER_ENTRY * (hashes.count() + 1)).bit_length(), MAX_BITS) - 1
        )
        probes = [
            shiftrightunsigned(hashes[0], shift).bitwiseAND(self._mask)
            for shift in _PROBE_SHIFTS
        ]
        nonzero_words = (
            hashes.select(explode(array(*probes)).alias("bit"))
            .groupBy(expr("bit div 64 AS word"))
            .agg(expr("bit_or(shiftleft(1L, int(bit % 64))) AS bits"))
            .toArrow()
        )
        self._words = np.zeros(self._mask // 64 + 1, np.int64)
        self._words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()

    def _probe(self, hashes: np.ndarray, shift: int) -> np.ndarray:
        bit_indices = (hashes.view(np.int64) >> shift) & self._mask
        return (self._words.take(bit_indices >> 6) >> (bit_indices & 63) & 1).astype(
            bool
        )

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the hashes that may be in the filter."""
        might_contain = self._probe(hashes, _PROBE_SHIFTS[0])
        for shift in _PROBE_SHIFTS[1:]:
            candidate_indices = np.flatnonzero(might_contain)
            might_contain[candidate_indices] = self._probe(
                hashes[candidate_indices], shift
            )
        return might_contain
