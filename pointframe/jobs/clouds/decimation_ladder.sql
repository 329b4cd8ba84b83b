WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY source_id, point_index // 1000000 ORDER BY point_index) - 1 AS place
    FROM points
)
SELECT factor, source_id, point_index, x, y, z
FROM (SELECT *, unnest([20, 400, 8000]) AS factor FROM ranked)
WHERE place % factor = 0
