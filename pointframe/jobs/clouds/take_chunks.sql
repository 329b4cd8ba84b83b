SELECT source_id, point_index, point_index // 100 AS chunk_id, x, y, z
FROM points
WHERE classification = 6 AND point_index < 200
