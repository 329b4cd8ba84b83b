WITH entries AS (
    SELECT frame_id, generate_subscripts(xyz, 1) - 1 AS point_index, unnest(xyz) AS p
    FROM (SELECT DISTINCT ON (frame_id) * FROM sensor_frames)
), halved AS (
    SELECT frame_id, point_index, coalesce(p.x, 'nan') AS x, coalesce(p.y, 'nan') AS y, coalesce(p.z, 'nan') AS z
    FROM entries
    WHERE point_index % 2 = 0
), cropped AS (
    SELECT * FROM halved WHERE x >= -1 AND y <= 2 AND NOT (isnan(x) OR isnan(y) OR isnan(z))
)
SELECT frame_id, 1 AS stage_no, point_index, x, y, z FROM halved
UNION ALL SELECT frame_id, 2, point_index, x, y, z FROM cropped
UNION ALL SELECT frame_id, 3, point_index, x - 1, y + 1, z + 0.5e0 FROM cropped
UNION ALL SELECT frame_id, 4, point_index, (x - 1) * 2, y + 1, (z + 0.5e0) * 3 FROM cropped
UNION ALL SELECT frame_id, 5, point_index, y + 1, (x - 1) * 2, (z + 0.5e0) * 3 FROM cropped
