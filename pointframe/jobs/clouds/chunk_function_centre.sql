SELECT source_id, point_index // 1000 AS chunk_id, row_number() OVER (chunk ORDER BY point_index) - 1 AS out_index,
       x - favg(x) OVER chunk AS x, y - favg(y) OVER chunk AS y, z - favg(z) OVER chunk AS z
FROM points
WINDOW chunk AS (PARTITION BY source_id, point_index // 1000)
