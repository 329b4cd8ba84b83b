SELECT source_id, point_index, 0.8e0 * p.x - 0.6e0 * p.y + 2 AS x, 0.6e0 * p.x + 0.8e0 * p.y + 1 AS y, p.z + 4 AS z,
       intensity, classification, gps_time
FROM points AS p
