"""Pack tokenized documents into fixed-capacity sequences using the minimum bin slack heuristic.

Pieces of equal length are interchangeable, so the whole corpus is packed at once from its length histogram,
which has at most ``capacity`` rows. The plan reserves a range of slots for each length, and each piece is assigned
a slot by its rank among the pieces of that length. The result doesn't depend on partitioning.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from pointframe.llm.batches import ColumnBatch, explode_texts
from pointframe.llm.frames import broadcast_if_small, get_unique_column_name
from pointframe.llm.tokenizer import load_tokenizer, broadcast_tokenizer
from pointframe.operators.ranking import with_row_ids, with_sort_rank

_PLACEMENT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def chunk_documents(
    docs: DataFrame,
    capacity: int = 2048,
    end_id: int = 0,
    id_bytes: int = 4,
    tokenizer_path: str | os.PathLike | None = None,
) -> DataFrame:
    """Tokenize each full text, append ``end_id``, and split the result only if it exceeds ``capacity``.

    Returns one row per piece: ``doc_id``, ``piece`` (0-based), ``start``, ``length`` and ``ids``, encoded as
    little-endian unsigned integers of ``id_bytes`` bytes each. A null or empty text yields one piece containing only
    ``end_id``. Rows with a null or duplicate ``doc_id`` are chunked like any other. Other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token")
    tokenizer_definition = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def chunk_batch(texts: list[str]) -> tuple[np.ndarray, ColumnBatch]:
        pieces = []
        for row_index, ids in enumerate(
            load_tokenizer(tokenizer_definition.value).encode(texts)
        ):
            ids = np.append(ids, np.uint32(end_id))
            if int(ids.max()) >> 8 * id_bytes:
                raise ValueError(f"Token {ids.max()} doesn't fit in {id_bytes} bytes")
            pieces += [
                (row_index, start, ids[start : start + capacity])
                for start in range(0, len(ids), capacity)
            ]
        row_indices, starts, token_arrays = zip(*pieces)
        return np.array(row_indices), {
            "piece": [start // capacity for start in starts],
            "start": starts,
            "length": [len(ids) for ids in token_arrays],
            "ids": [ids.astype(f"<u{id_bytes}").tobytes() for ids in token_arrays],
        }

    return explode_texts(
        docs.select("doc_id", "text"),
        chunk_batch,
        "piece int, start bigint, length bigint, ids binary",
    )


def _reachable_sums(
    histogram: Mapping[int, int], capacity: int
) -> tuple[int, dict[int, int]]:
    """Return the largest subset sum that fits and, per length, a bitset of the sums reachable with shorter pieces."""
    capacity_mask = (2 << capacity) - 1
    sums = 1
    shorter_sums = {}
    for length, count in histogram.items():
        shorter_sums[length] = sums
        remaining = min(count, capacity // length)
        multiplier = 1
        while remaining:
            sums |= (sums << multiplier * length) & capacity_mask
            remaining -= multiplier
            multiplier = min(2 * multiplier, remaining)
    return sums.bit_length() - 1, shorter_sums


def _backtrack_subset(
    histogram: Mapping[int, int], target: int, shorter_sums: Mapping[int, int]
) -> dict[int, int] | None:
    """Select pieces whose lengths sum to ``target``, preferring long ones so that short ones remain to fill gaps.

    The target and bitsets may be stale, computed when more pieces were available. Any pattern found is still
    optimal in that case, but the search may fail and return ``None``.
    """
    pattern = {}
    for length in reversed(histogram):
        if length > target:
            continue
        for count in range(min(histogram[length], target // length), 0, -1):
            if shorter_sums[length] >> (target - count * length) & 1:
                pattern[length] = count
                target -= count * length
                break
        if not target:
            return pattern
    return None


def minimum_slack_patterns(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[dict[int, int], int]]:
    """Greedily fill each bin as full as the remaining pieces allow. Yield each packing pattern and its bin count."""
    remaining = dict(sorted(histogram.items()))
    reachable = _reachable_sums(remaining, capacity)
    while remaining:
        if (pattern := _backtrack_subset(remaining, *reachable)) is None:
            reachable = _reachable_sums(remaining, capacity)
            continue
        n_bins = min(remaining[length] // count for length, count in pattern.items())
        for length, count in pattern.items():
            remaining[length] -= n_bins * count
            if not remaining[length]:
                del remaining[length]
        yield pattern, n_bins


def _plan_placements(histogram: Mapping[int, int], capacity: int) -> pa.Table:
    """Map the rank ranges of each piece length to sequence ids and offsets."""
    rows, ranks, sequence_id = [], Counter(), 0
    for pattern, n_bins in minimum_slack_patterns(histogram, capacity):
        offset = 0
        for length, count in pattern.items():
            rows.append(
                (
                    length,
                    ranks[length],
                    ranks[length] + n_bins * count,
                    count,
                    sequence_id,
                    offset,
                )
            )
            ranks[length] += n_bins * count
            offset += length * count
        sequence_id += n_bins
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(_PLACEMENT_COLUMNS)).T),
        names=_PLACEMENT_COLUMNS,
    )


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add or replace ``sequence_id`` and ``offset`` for rows with ``doc_id``, ``piece`` and ``length``.

    Sequences are numbered from 0, fullest first, and filled from offset 0 without gaps. Pieces of equal length
    are assigned in order of ``doc_id`` and ``piece``; duplicate rows each get a slot. Other columns pass through and
    empty input returns no rows. Both output columns are null if the length is null, below 1 or above ``capacity``.
    """
    row_id_col = get_unique_column_name(pieces, "_row")
    placement_col = get_unique_column_name(pieces, "_place")
    indexed = with_row_ids(pieces, row_id_col)
    valid_pieces = indexed.selectExpr(
        f"{row_id_col} AS row", "doc_id", "piece", "length"
    ).filter(f"length BETWEEN 1 AND {capacity}")
    histogram = dict(valid_pieces.groupBy("length").count().collect())
    plan = broadcast_if_small(
        pieces.sparkSession.createDataFrame(_plan_placements(histogram, capacity))
    )
    placements = (
        with_sort_rank(valid_pieces, ["length"], ["doc_id", "piece", "row"], "rank")
        .join(plan, "length")
        .filter("rank >= first_rank AND rank < end_rank")
        .selectExpr(
            f"row AS {row_id_col}",
            f"""struct(first_sequence + (rank - first_rank) div per_sequence AS sequence_id,
                first_offset + (rank - first_rank) % per_sequence * length AS offset) AS {placement_col}""",
        )
    )
    joined = indexed.join(placements.hint("shuffle_hash"), row_id_col, "left")
    return joined.withColumns(
        {name: col(placement_col)[name] for name in ("sequence_id", "offset")}
    ).drop(row_id_col, placement_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    pieces = packed.filter("sequence_id IS NOT NULL").groupBy("sequence_id")
    return pieces.agg(
        expr("sort_array(collect_list(struct(offset, doc_id, ids))) AS pieces")
    ).selectExpr(
        "sequence_id",
        "aggregate(pieces.ids, X'', (so_far, ids) -> concat(so_far, ids)) AS ids",
        "pieces.doc_id AS doc_ids",
        "pieces.offset AS offsets",
    )
