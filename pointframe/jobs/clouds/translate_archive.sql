SELECT source_id, point_index, x + 2 AS x, y + 1 AS y, z + 4 AS z
FROM points
