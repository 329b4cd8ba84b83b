SELECT source_id, point_index, points.y AS x, points.x AS y, z
FROM points
