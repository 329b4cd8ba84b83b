"""SQL expressions for polygons, over an implicitly closed ``ring`` column of (x, y) vertices or over its edges."""

from __future__ import annotations

from pointframe.functions.expressions import double_sql, finite_sql, squared_length_sql


def _map_edges_sql(expr: str) -> str:
    """Return SQL for an array of ``expr`` evaluated on each edge from p to q."""
    return f"zip_with(ring, concat(slice(ring, 2, size(ring)), array(ring[0])), (p, q) -> {expr})"


def _sum_edges_sql(expr: str) -> str:
    return f"aggregate({_map_edges_sql(expr)}, 0D, (total, part) -> total + part)"


HAS_VALID_RING = f"coalesce(size(ring) >= 3 AND forall(ring, v -> {finite_sql('v.x', 'v.y')}), false)"

# Shoelace formula, positive for counter-clockwise rings. Using the first vertex as origin keeps the products small.
RING_SIGNED_AREA = _sum_edges_sql(
    "((p.x - ring[0].x) * (q.y - ring[0].y) - (q.x - ring[0].x) * (p.y - ring[0].y)) / 2"
)
RING_AREA = f"abs({RING_SIGNED_AREA})"
RING_PERIMETER = _sum_edges_sql("hypot(q.x - p.x, q.y - p.y)")

# Orient each edge from its lower endpoint a to its upper endpoint b, so winding order can't affect rounding.
RING_EDGES = _map_edges_sql("""IF(p.y < q.y OR (p.y = q.y AND p.x <= q.x),
        struct(p.x AS ax, p.y AS ay, q.x AS bx, q.y AS by),
        struct(q.x AS ax, q.y AS ay, p.x AS bx, p.y AS by))""")

_ON_EDGE_SCORE = 1 << 32
_UNROLLED_EDGES = 6


def _edge_side_sql(edge: str) -> str:
    """Return SQL for the cross product: positive if (x, y) is left (west) of the edge, zero if collinear."""
    return f"(({edge}.bx - {edge}.ax) * (y - {edge}.ay) - ({edge}.by - {edge}.ay) * (x - {edge}.ax))"


def _ray_crossing_sql(edge: str) -> str:
    """Score an edge: 1 if the point's eastward ray crosses it, or above any crossing count if the point is on it."""
    in_x_range = (
        f"x >= least({edge}.ax, {edge}.bx) AND x <= greatest({edge}.ax, {edge}.bx)"
    )
    return f"""CASE
        WHEN {edge}.ay IS NULL OR y < {edge}.ay OR y > {edge}.by THEN 0L
        WHEN {_edge_side_sql(edge)} > 0 THEN bigint(y < {edge}.by)
        WHEN {_edge_side_sql(edge)} = 0 AND {in_x_range} THEN {_ON_EDGE_SCORE}L
        ELSE 0L END"""


def point_in_ring_sql(edges: str) -> str:
    """Return a SQL predicate for whether (x, y) is on the ring or inside it by the even-odd rule.

    ``edges`` must include every edge that spans the point's y. Spark interprets lambdas, so the first
    few edges (usually all of them) are unrolled to benefit from code generation.
    """
    unrolled_sum = " + ".join(
        _ray_crossing_sql(f"get({edges}, {index})") for index in range(_UNROLLED_EDGES)
    )
    remaining_sum = f"aggregate(slice({edges}, {_UNROLLED_EDGES + 1}, size({edges})), 0L, (total, e) -> total + {_ray_crossing_sql('e')})"
    odd_or_on_edge_mask = 1 | -_ON_EDGE_SCORE
    return f"(({unrolled_sum} + IF(size({edges}) > {_UNROLLED_EDGES}, {remaining_sum}, 0L)) & {odd_or_on_edge_mask}L) != 0"


def near_edge_sql(edges: str, distance: float) -> str:
    """Return a SQL predicate for whether (x, y) is within ``distance`` (inclusive) of any edge."""
    max_dist_sq = double_sql(distance * distance)
    dot_product = "((x - e.ax) * (e.bx - e.ax) + (y - e.ay) * (e.by - e.ay))"
    length_sq = squared_length_sql(["e.bx - e.ax", "e.by - e.ay"])
    return f"""exists({edges}, e -> CASE
        WHEN {dot_product} <= 0 THEN {squared_length_sql(["x - e.ax", "y - e.ay"])} <= {max_dist_sq}
        WHEN {dot_product} >= {length_sq} THEN {squared_length_sql(["x - e.bx", "y - e.by"])} <= {max_dist_sq}
        ELSE {_edge_side_sql("e")} * {_edge_side_sql("e")} <= {max_dist_sq} * {length_sq} END)"""
