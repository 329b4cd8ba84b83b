SELECT source_id, file_path,
       count(point_index) AS point_count,
       count(DISTINCT point_index // 1000) AS chunk_count,
       min(x) AS min_x, min(y) AS min_y, min(z) AS min_z, max(x) AS max_x, max(y) AS max_y, max(z) AS max_z
FROM sources FULL JOIN points USING (source_id)
GROUP BY ALL
