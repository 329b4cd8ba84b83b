WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY source_id ORDER BY point_index) - 1 AS place
    FROM points
    WHERE z >= 3
)
SELECT source_id, point_index, place // 3 AS out_index, x, y, z
FROM ranked
WHERE place % 3 = 0
