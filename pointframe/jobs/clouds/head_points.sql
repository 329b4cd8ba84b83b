SELECT source_id, point_index, row_number() OVER (PARTITION BY source_id ORDER BY point_index) - 1 AS out_index, x, y, z
FROM points
QUALIFY out_index < 100
