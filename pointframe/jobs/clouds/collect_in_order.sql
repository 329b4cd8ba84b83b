WITH kept AS (
    SELECT * FROM points
    WHERE z >= 3
    QUALIFY row_number() OVER (PARTITION BY source_id, point_index // 1000000 ORDER BY point_index) % 20 = 1
), previews AS (
    SELECT source_id, list([x, y, z] ORDER BY point_index) AS xyz FROM kept GROUP BY source_id
)
SELECT source_id, coalesce(len(xyz), 0) AS point_count, coalesce(xyz, []) AS xyz
FROM sources LEFT JOIN previews USING (source_id)
