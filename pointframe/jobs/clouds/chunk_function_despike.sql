WITH marked AS (
    SELECT *, point_index // 1000 AS chunk_id,
           list_sort(list(z) OVER (PARTITION BY source_id, point_index // 1000 ORDER BY point_index
                                   ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING)) AS around
    FROM points
)
SELECT source_id, chunk_id, row_number() OVER (PARTITION BY source_id, chunk_id ORDER BY point_index) - 1 AS out_index,
       x, y, z
FROM marked
WHERE abs(z - around[(len(around) + 1) // 2]) <= 30
