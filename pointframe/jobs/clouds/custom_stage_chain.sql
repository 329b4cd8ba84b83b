WITH entries AS (
    SELECT frame_id, generate_subscripts(xyz, 1) - 1 AS point_index, unnest(xyz) AS p
    FROM (SELECT DISTINCT ON (frame_id) * FROM sensor_frames)
)
SELECT frame_id, point_index, p.x AS x, p.y AS y, p.z + 1.8e0 AS z
FROM entries
WHERE p.x * p.x + p.y * p.y + p.z * p.z BETWEEN 4 AND 900
QUALIFY row_number() OVER (PARTITION BY frame_id, point_index // 100 ORDER BY point_index) % 2 = 1
