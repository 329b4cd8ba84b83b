WITH entries AS (
    SELECT frame_id, sensor_id, captured_at, generate_subscripts(xyz, 1) - 1 AS point_index, unnest(xyz) AS p
    FROM (SELECT DISTINCT ON (frame_id) * FROM sensor_frames)
)
SELECT frame_id, point_index, sensor_id, captured_at, p.x AS x, p.y AS y, p.z + 1.8e0 AS z
FROM entries
WHERE p.x BETWEEN -20 AND 20 AND p.y BETWEEN -10 AND 10 AND p.z BETWEEN -1.5 AND 3
QUALIFY row_number() OVER (PARTITION BY frame_id, point_index // 100 ORDER BY point_index) % 2 = 1
