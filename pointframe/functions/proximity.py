"""Neighbour searches within one tile, pruned with bounding boxes. Point arrays have one row per axis."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np

from pointframe.functions.connectivity import label_connected_components

_BOX_POINTS = 64
_QUERIES_AT_ONCE = 384
_BOXES_AT_ONCE = 16
_PAIRS_PER_BATCH = 1 << 18

# Voxel size relative to the radius. Points in one voxel are always in range; those three or more apart never are.
_VOXEL_SIZE_RATIO = 0.55
_FORWARD_NEIGHBOUR_OFFSETS = np.transpose(
    [offset for offset in product(range(-2, 3), repeat=3) if offset > (0, 0, 0)]
)


def _split_into_boxes(
    points: np.ndarray, indices: np.ndarray, max_size: int
) -> Iterator[np.ndarray]:
    """Recursively split ``indices`` at the median of the longest axis into boxes of at most ``max_size`` points."""
    if len(indices) <= max_size:
        yield indices
        return
    coords = points.take(indices, axis=1)
    mid = len(indices) // 2
    indices = indices[
        coords[(coords.max(axis=1) - coords.min(axis=1)).argmax()].argpartition(mid)
    ]
    yield from _split_into_boxes(points, indices[:mid], max_size)
    yield from _split_into_boxes(points, indices[mid:], max_size)


def _squared_length(components: np.ndarray) -> np.ndarray:
    return np.square(components, out=components).sum(axis=0)


def _squared_box_distance(
    low: np.ndarray, high: np.ndarray, other_low: np.ndarray, other_high: np.ndarray
) -> np.ndarray:
    return _squared_length(
        np.maximum(np.maximum(other_low - high, low - other_high), 0)
    )


class _PackedBoxes:
    """Spatial index. ``members`` has one row of point indices per box, padded with -1; ``points`` pads with inf."""

    def __init__(self, points: np.ndarray, indices: np.ndarray, least: int):
        boxes = list(_split_into_boxes(points, indices, max(_BOX_POINTS, 2 * least)))
        self.members = np.full((len(boxes), max(least, *map(len, boxes))), -1)
        for row, box in zip(self.members, boxes):
            row[: len(box)] = box
        self.points = np.pad(points, [(0, 0), (0, 1)], constant_values=np.inf).take(
            self.members, axis=1
        )
        self.low = self.points.min(axis=2)
        self.high = self.points.max(axis=2, where=self.members >= 0, initial=-np.inf)

    def distance_range(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on the squared distance from any query to each box."""
        low = queries.min(axis=1, keepdims=True)
        high = queries.max(axis=1, keepdims=True)
        max_dist_sq = _squared_length(np.maximum(high - self.low, self.high - low))
        return _squared_box_distance(low, high, self.low, self.high), max_dist_sq


def _limit_duplicates(points: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the first ``k`` points per location; further duplicates can't be among the k nearest."""
    order = np.lexsort(points)
    keep_mask = np.ones(len(order), bool)
    keep_mask[k:] = (points[:, order[k:]] != points[:, order[:-k]]).any(axis=0)
    return order[keep_mask]


def find_k_nearest(
    queries: np.ndarray, targets: np.ndarray, k: int, radius_sq: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's ``k`` smallest squared distances and the index of its nearest target (lowest on a tie).

    Distances are infinite if they exceed ``radius_sq`` or there is no target.
    """
    knn_dist_sq = np.full((queries.shape[1], k), np.inf)
    nearest_idx = np.zeros(queries.shape[1], np.int64)
    if not queries.size or not targets.size:
        return knn_dist_sq, nearest_idx
    boxes = _PackedBoxes(targets, _limit_duplicates(targets, k), k)
    for batch_idx in _split_into_boxes(
        queries, np.arange(queries.shape[1]), _QUERIES_AT_ONCE
    ):
        batch = queries.take(batch_idx, axis=1)[:, :, None]
        min_dist_sq, max_dist_sq = boxes.distance_range(batch[:, :, 0])
        # Every box holds at least k targets (or all of them), so any single box bounds the search radius.
        candidates = np.flatnonzero(min_dist_sq <= min(radius_sq, max_dist_sq.min()))
        if not len(candidates):
            continue
        box_dist_sq = _squared_box_distance(
            batch,
            batch,
            boxes.low.take(candidates, axis=1)[:, None],
            boxes.high.take(candidates, axis=1)[:, None],
        )
        initial_dist_sq = _squared_length(
            batch - boxes.points.take(candidates[box_dist_sq.argmin(axis=1)], axis=1)
        )
        bound = np.minimum(
            (
                initial_dist_sq.min(axis=1)
                if k == 1
                else np.sort(initial_dist_sq)[:, k - 1]
            ),
            radius_sq,
        )
        query_idx, box_idx = np.nonzero(box_dist_sq <= bound[:, None])
        dist_sq = _squared_length(
            batch.take(query_idx, axis=1)
            - boxes.points.take(candidates[box_idx], axis=1)
        )
        pair_idx, slot = np.nonzero(dist_sq <= bound[query_idx, None])
        query_idx = query_idx[pair_idx]
        match_dist_sq = dist_sq[pair_idx, slot]
        target_idx = boxes.members[candidates[box_idx[pair_idx]], slot]
        order = np.lexsort((target_idx, match_dist_sq, query_idx))
        rank = np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx)
        knn_dist_sq[batch_idx[query_idx[rank < k]], rank[rank < k]] = match_dist_sq[
            order[rank < k]
        ]
        nearest_idx[batch_idx[query_idx[rank == 0]]] = target_idx[order[rank == 0]]
    return knn_dist_sq, nearest_idx


def _prepend_ones(offsets: np.ndarray) -> np.ndarray:
    return np.concatenate([np.ones_like(offsets[:1]), offsets])


def _moved(moments: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return each moment matrix after translating its points by the matching column of ``offsets``."""
    translation = np.tile(np.eye(4), (len(moments), 1, 1))
    translation[:, 1:, 0] = offsets.T
    return translation @ moments @ translation.transpose(0, 2, 1)


def compute_neighbourhood_moments(
    queries: np.ndarray, targets: np.ndarray, weights: np.ndarray, radius_sq: float
) -> np.ndarray:
    """Return each query's weighted sum of v v' over the targets in range, where v = (1, target - query)."""
    moments = np.zeros((queries.shape[1], 4, 4))
    if not queries.size or not targets.size:
        return moments
    boxes = _PackedBoxes(targets, np.arange(targets.shape[1]), 1)
    box_vectors = _prepend_ones(
        targets.take(boxes.members, axis=1) - boxes.low[:, :, None]
    ) * (boxes.members >= 0)
    box_moments = np.einsum(
        "ibp,jbp->bij", box_vectors * weights[boxes.members], box_vectors
    )
    for batch_idx in _split_into_boxes(
        queries, np.arange(queries.shape[1]), 2 * _BOX_POINTS
    ):
        batch = queries.take(batch_idx, axis=1)
        low = batch.min(axis=1, keepdims=True)
        high = batch.max(axis=1, keepdims=True)
        min_dist_sq, max_dist_sq = boxes.distance_range(batch)
        contained_boxes = np.flatnonzero(max_dist_sq <= radius_sq)
        partial_boxes = np.flatnonzero(
            (min_dist_sq <= radius_sq) & (max_dist_sq > radius_sq)
        )
        total = np.tile(
            _moved(
                box_moments[contained_boxes], boxes.low[:, contained_boxes] - low
            ).sum(axis=0),
            (len(batch_idx), 1, 1),
        )
        for start in range(0, len(partial_boxes), _BOXES_AT_ONCE):
            indices = boxes.members[
                partial_boxes[start : start + _BOXES_AT_ONCE]
            ].ravel()
            candidates = targets.take(indices, axis=1)
            indices = indices[
                (indices >= 0)
                & (
                    _squared_box_distance(low, high, candidates, candidates)
                    <= radius_sq
                )
            ]
            candidates = targets.take(indices, axis=1)
            in_range = (
                _squared_length(batch[:, :, None] - candidates[:, None]) <= radius_sq
            ).astype(float)
            vectors = _prepend_ones(candidates - low)
            total += (
                in_range
                @ (vectors[:, None] * vectors * weights[indices]).reshape(16, -1).T
            ).reshape(-1, 4, 4)
        moments[batch_idx] = _moved(total, low - batch)
    return moments


def select_by_min_spacing(points: np.ndarray, spacing: float) -> np.ndarray:
    """Return a mask of points selected greedily in input order, each at least ``spacing`` from those before it.

    All close pairs are held in memory, so the caller must bound the point density.
    """
    if not points.size:
        return np.zeros(0, bool)
    boxes = _PackedBoxes(points, np.arange(points.shape[1]), 1)
    pairs = []
    for batch_idx in _split_into_boxes(
        points, np.arange(points.shape[1]), 2 * _BOX_POINTS
    ):
        batch = points.take(batch_idx, axis=1)
        candidate_idx = boxes.members[
            boxes.distance_range(batch)[0] < spacing * spacing
        ].ravel()
        low = batch.min(axis=1, keepdims=True)
        high = batch.max(axis=1, keepdims=True)
        candidates = points.take(candidate_idx, axis=1)
        candidate_idx = candidate_idx[
            (candidate_idx >= 0)
            & (
                _squared_box_distance(low, high, candidates, candidates)
                < spacing * spacing
            )
        ]
        is_close = (
            _squared_length(
                batch[:, :, None] - points.take(candidate_idx, axis=1)[:, None]
            )
            < spacing * spacing
        )
        rows, cols = np.nonzero(is_close & (batch_idx[:, None] < candidate_idx))
        pairs.append([batch_idx[rows], candidate_idx[cols]])
    earlier, later = np.concatenate(pairs, axis=1)
    keep_mask = np.ones(points.shape[1], bool)
    while len(earlier):
        has_predecessor = np.bincount(later, minlength=len(keep_mask)) > 0
        keep_mask[later[~has_predecessor[earlier]]] = False
        is_unresolved = keep_mask[earlier] & keep_mask[later]
        earlier = earlier[is_unresolved]
        later = later[is_unresolved]
    return keep_mask


def _build_voxel_graph(
    points: np.ndarray, voxel_size: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each point's voxel ID and the voxel pairs (a, b) that are at most two apart along every axis."""
    voxel_coords = ((points - points.min(axis=1, keepdims=True)) / voxel_size).astype(
        np.int64
    )
    strides = np.cumprod([1, *(voxel_coords[:2].max(axis=1) + 3)])
    keys, voxel_ids = np.unique(strides @ voxel_coords, return_inverse=True)
    neighbour_keys = keys[:, None] + strides @ _FORWARD_NEIGHBOUR_OFFSETS
    neighbour_ids = np.searchsorted(keys, neighbour_keys)
    a, offset_idx = np.nonzero(keys.take(neighbour_ids, mode="clip") == neighbour_keys)
    return voxel_ids, a, neighbour_ids[a, offset_idx]


def cluster_by_radius(points: np.ndarray, radius: float) -> np.ndarray:
    """Cluster points connected by hops of at most ``radius``; return the index of each point's representative.

    The graph links voxels rather than points. Each voxel pair tests growing batches of point pairs and stops once
    connected, directly or transitively, so denser points need fewer tests and close pairs are never materialized.
    """
    voxel_ids, a, b = _build_voxel_graph(points, _VOXEL_SIZE_RATIO * radius)
    order = np.argsort(voxel_ids)
    counts = np.bincount(voxel_ids)
    points, starts = points.take(order, axis=1), np.cumsum(counts) - counts
    low, high = (
        ufunc.reduceat(points, starts, axis=1) for ufunc in (np.minimum, np.maximum)
    )
    is_unresolved = (
        _squared_box_distance(low[:, a], high[:, a], low[:, b], high[:, b])
        <= radius * radius
    )
    root, num_tested = np.arange(len(counts)), 0
    while is_unresolved.any():
        a, b = a[is_unresolved], b[is_unresolved]
        pair_counts = counts[a] * counts[b]
        batch_size = min(num_tested + 1, _PAIRS_PER_BATCH // len(a) + 1)
        offset_a, offset_b = np.divmod(
            (num_tested + np.arange(batch_size)) % pair_counts[:, None], counts[b, None]
        )
        dist_sq = _squared_length(
            points[:, starts[a, None] + offset_a]
            - points[:, starts[b, None] + offset_b]
        )
        is_linked = (dist_sq <= radius * radius).any(axis=1)
        root = label_connected_components(
            root[a[is_linked]], root[b[is_linked]], len(root)
        )[root]
        num_tested = num_tested + batch_size
        is_unresolved = (root[a] != root[b]) & (pair_counts > num_tested)
    return order[starts[root[voxel_ids]]]
