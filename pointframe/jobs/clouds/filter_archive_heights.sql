SELECT source_id, point_index, x, y, z
FROM points
WHERE z BETWEEN 3 AND 1500
