WITH chunked AS (
    SELECT *, point_index // 1000 AS chunk_id FROM points
), quartiles AS (
    SELECT source_id, chunk_id,
           list(z ORDER BY z)[(count(*) + 3) // 4] AS low, list(z ORDER BY z)[(3 * count(*) + 3) // 4] AS high
    FROM chunked
    GROUP BY source_id, chunk_id
)
SELECT source_id, point_index, if(z <= low, 'low', 'high') AS split_key, x, y, z
FROM chunked JOIN quartiles USING (source_id, chunk_id)
WHERE z <= low OR z > high
QUALIFY row_number() OVER (PARTITION BY source_id, chunk_id, z <= low ORDER BY point_index) % 3 = 1
