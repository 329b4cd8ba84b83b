SELECT source_id, point_index, x * 2 AS x, y, z * 3 AS z
FROM points
