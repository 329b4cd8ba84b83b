"""Delaunay triangulation of a single tile, using batched point insertion and edge flips.

Predicates use floating point where the error bound allows (Shewchuk, 1997) and fall back to exact integer
arithmetic, so overlapping tiles always agree. Cocircular points are fan-triangulated from the lowest-index point.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import cached_property

import numpy as np

GHOST_VERTEX = -1
_ERROR_BOUND = 2e-15
_CORNERS = np.arange(3)


def _orient_2d(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the orientation determinant and the magnitude of its terms.

    The determinant is positive if the origin is left of the line from the first point to the second.
    """
    left, right = x[0] * y[1], y[0] * x[1]
    return left - right, abs(left) + abs(right)


def _in_circle(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the in-circle determinant and the magnitude of its terms.

    The determinant is positive if the origin is inside the circumcircle of a counter-clockwise triangle.
    """
    a, b, c = x * x + y * y
    det = (
        a * (x[1] * y[2] - x[2] * y[1])
        + b * (x[2] * y[0] - x[0] * y[2])
        + c * (x[0] * y[1] - x[1] * y[0])
    )
    return det, a * b + b * c + c * a


class _HalfEdgeMesh:
    """Triangle mesh in which triangle t has half-edges 3t to 3t + 2, in counter-clockwise order.

    Each half-edge has an ``origin`` vertex and an opposite ``twin`` half-edge.
    """

    def __init__(self, x: np.ndarray, y: np.ndarray):
        self.x, self.y, self.size = x, y, 0
        # The last entry is a sentinel slot that absorbs writes to index GHOST_VERTEX.
        self.origin, self.twin = np.full((2, 9 * len(x) + 1), GHOST_VERTEX)
        self._moved = np.append(np.arange(9 * len(x)), GHOST_VERTEX)
        self._claims = np.empty(9 * len(x), np.int64)
        triangles = self._moved[:-1].reshape(-1, 3)
        self.next = triangles[:, [1, 2, 0]].ravel()
        self.previous = triangles[:, [2, 0, 1]].ravel()

    @cached_property
    def _whole_numbers(self) -> np.ndarray:
        mantissas, exponents = np.frexp([self.x, self.y])
        return (mantissas * 2.0**53).astype(np.int64).astype(object) << (
            exponents - exponents.min()
        ).astype(object)

    def sign(
        self, predicate: Callable, vertices: np.ndarray, query: np.ndarray
    ) -> np.ndarray:
        """Return the exact sign of ``predicate`` for the rows of ``vertices``, relative to the ``query`` points."""
        det, magnitude = predicate(
            self.x[vertices] - self.x[query], self.y[vertices] - self.y[query]
        )
        signs = np.sign(det)
        if len(uncertain := np.flatnonzero(~(np.abs(det) > _ERROR_BOUND * magnitude))):
            exact = (
                self._whole_numbers[:, vertices[:, uncertain]]
                - self._whole_numbers[:, None, query[uncertain]]
            )
            signs[uncertain] = np.sign(predicate(*exact)[0])
        return signs

    def _convex_chain(self, chain: np.ndarray) -> np.ndarray:
        """Remove points that don't form a left turn. The stride doubles while each pass removes only a few."""
        stride = 1
        while True:
            turns = self.sign(
                _orient_2d,
                np.array([chain[: -2 * stride], chain[stride:-stride]]),
                chain[2 * stride :],
            )
            non_convex = stride + np.flatnonzero(turns <= 0)
            if stride == 1 and not len(non_convex):
                return chain
            chain = np.delete(chain, non_convex)
            stride = 2 * stride if 0 < len(non_convex) <= 2 * stride else 1

    def cover_hull(self) -> np.ndarray:
        """Triangulate the convex hull and return its vertices."""
        indices = np.arange(len(self.x))
        ring = hull = np.concatenate(
            [self._convex_chain(chain)[:-1] for chain in (indices, indices[::-1])]
        )
        while len(ring) > 2:
            ears = np.column_stack([ring[:-2:2], ring[1:-1:2], ring[2::2]]).ravel()
            self.origin[self.size : self.size + len(ears)] = ears
            self.size, ring = self.size + len(ears), np.delete(ring, slice(1, -1, 2))
        start = self.origin[: self.size]
        end = self.origin[self.next[: self.size]]
        _, edges, twins = np.intersect1d(
            start * len(self.x) + end, end * len(self.x) + start, return_indices=True
        )
        self.twin[edges] = twins
        self._restore(edges)
        return hull

    def _winners(self, *keys: np.ndarray) -> np.ndarray:
        """Return the indices of candidates that acquire all their keys. On a conflict, the last write wins."""
        keys, candidates = np.column_stack(keys), np.arange(len(keys[0]))[:, None]
        self._claims[keys] = candidates
        return np.flatnonzero((self._claims[keys] == candidates).all(axis=1))

    def _join(self, edges: np.ndarray, twins: np.ndarray) -> None:
        self.twin[edges], self.twin[twins] = twins, edges

    def _relocate(self, old_edges: np.ndarray, new_edges: np.ndarray) -> None:
        """Update twin links for reindexed half-edges, including twins that are also being reindexed."""
        self._moved[old_edges] = new_edges
        self._join(new_edges, self._moved[self.twin[old_edges]])
        self._moved[old_edges] = old_edges

    def _restore(self, edges: np.ndarray) -> None:
        """Flip illegal edges, starting from ``edges`` and propagating outward, until all are Delaunay."""
        while len(edges := edges[self.twin[edges] != GHOST_VERTEX]):
            edges = edges[self._winners(np.minimum(edges, self.twin[edges]))]
            twins = self.twin[edges]
            a, b, c, d = quads = self.origin[
                np.array([edges, twins, self.previous[edges], self.previous[twins]])
            ]
            signs = self.sign(_in_circle, quads[:3], d)
            illegal = np.flatnonzero(
                (signs > 0) | ((signs == 0) & (np.minimum(c, d) < np.minimum(a, b)))
            )
            flipped = illegal[
                selected := self._winners(edges[illegal] // 3, twins[illegal] // 3)
            ]
            sides = np.concatenate([edges[flipped], twins[flipped]])
            diagonals = self.previous[np.array([twins[flipped], edges[flipped]])]
            self.origin[sides] = np.concatenate([d[flipped], c[flipped]])
            self._relocate(diagonals.ravel(), sides)
            self._join(*diagonals)
            edges = np.concatenate(
                [sides, self.next[sides], edges[np.delete(illegal, selected)]]
            )

    def _locate(
        self, points: np.ndarray, triangles: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Locate each point by walking the mesh from ``triangles``.

        Returns a half-edge of the containing triangle and whether the point lies on that half-edge.
        """
        found = np.empty_like(points)
        on_edge = np.empty(len(points), bool)
        active = np.arange(len(points))
        while len(active):
            edges = np.add.outer(3 * triangles, _CORNERS).ravel()
            signs = self.sign(
                _orient_2d,
                self.origin[np.array([edges, self.next[edges]])],
                points[active].repeat(3),
            )
            min_idx = 3 * np.arange(len(active)) + signs.reshape(-1, 3).argmin(axis=1)
            found[active], on_edge[active], is_outside = (
                edges[min_idx],
                signs[min_idx] == 0,
                signs[min_idx] < 0,
            )
            active = active[is_outside]
            triangles = self.twin[edges[min_idx[is_outside]]] // 3
        # Points on the same edge must map to the same triangle so that the conflict is detected.
        return np.where(on_edge, np.maximum(found, self.twin[found]), found), on_edge

    def insert(self, points: np.ndarray, start_vertices: np.ndarray) -> np.ndarray:
        """Insert at most one point per triangle, searching from ``start_vertices``. Return the inserted points."""
        triangle_by_vertex = np.empty(len(self.x) + 1, np.int64)
        triangle_by_vertex[self.origin[: self.size]] = np.arange(self.size) // 3
        edges, on_edge = self._locate(points, triangle_by_vertex[start_vertices])
        selected = self._winners(edges // 3)
        points = points[selected]
        edges = edges[selected]
        on_edge = on_edge[selected]
        old_edges = np.array([edges, self.next[edges], self.previous[edges]])
        new_edges = np.vstack(
            [edges, self.size + 3 * np.arange(2 * len(points)).reshape(2, -1)]
        )
        vertices, self.size = self.origin[old_edges], self.size + 6 * len(points)
        self._relocate(old_edges.ravel(), new_edges.ravel())
        self.origin[new_edges], self.origin[self.next[new_edges]] = (
            vertices,
            vertices[[1, 2, 0]],
        )
        self.origin[self.previous[new_edges]] = points
        self._join(self.next[new_edges], self.previous[new_edges[[1, 2, 0]]])
        # A point on an edge creates a degenerate triangle. Flips remove interior ones; delete those on the hull here.
        degenerate = edges[on_edge & (self.twin[edges] == GHOST_VERTEX)]
        removed_edges = np.concatenate(
            [degenerate, self.next[degenerate], self.previous[degenerate]]
        )
        self.twin[self.twin[removed_edges]] = self.twin[removed_edges] = self.origin[
            removed_edges
        ] = GHOST_VERTEX
        self._restore(new_edges.ravel())
        return points


def triangulate(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Return the Delaunay triangles as rows of ascending point indices.

    Points must be distinct and sorted by x, then y. Each hull edge also produces a row that starts with
    ``GHOST_VERTEX``. The result is empty if all points are collinear.
    """
    mesh = _HalfEdgeMesh(np.ascontiguousarray(x), np.ascontiguousarray(y))
    if len(x) < 3 or len(hull := mesh.cover_hull()) < 3:
        return np.empty((0, 3), np.int64)
    # Insert points in random order. Each search starts from the preceding inserted vertex in serpentine order.
    strip = np.arange(len(x)) // math.isqrt(4 * len(x))
    order = np.lexsort((np.where(strip % 2, -y, y), strip))
    ranks = np.random.default_rng(0).permutation(len(x))
    in_mesh = np.isin(np.arange(len(x)), hull)
    while len(inserted := np.flatnonzero(in_mesh[order])) < len(x):
        batch = np.flatnonzero(~in_mesh[order] & (ranks < 2 * len(inserted)))
        batch = batch[np.argsort(ranks[batch])]
        in_mesh[
            mesh.insert(
                order[batch],
                order[inserted[np.maximum(np.searchsorted(inserted, batch) - 1, 0)]],
            )
        ] = True
    vertices = mesh.origin[: mesh.size]
    hull_edges = np.flatnonzero(
        (mesh.twin[: mesh.size] == GHOST_VERTEX) & (vertices != GHOST_VERTEX)
    )
    ghost_triangles = np.column_stack(
        [
            np.full(len(hull_edges), GHOST_VERTEX),
            vertices[hull_edges],
            vertices[mesh.next[hull_edges]],
        ]
    )
    return np.sort(
        np.vstack([vertices[vertices != GHOST_VERTEX].reshape(-1, 3), ghost_triangles]),
        axis=1,
    )
