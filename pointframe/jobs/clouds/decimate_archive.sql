SELECT source_id, point_index, point_index // 1000 AS chunk_id, x, y, z
FROM points
QUALIFY row_number() OVER (PARTITION BY source_id, point_index // 1000 ORDER BY point_index) % 3 = 1
