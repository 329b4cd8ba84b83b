WITH cells AS (
    SELECT survey_id, floor(x / 2)::BIGINT AS cell_x, floor(y / 2)::BIGINT AS cell_y,
           count(*) AS point_count, min(z) AS min_z, max(z) AS max_z, avg(z) AS mean_z,
           avg(intensity) FILTER (return_number = 1) AS first_intensity,
           min(z) FILTER (classification = 2) AS ground, max(z) FILTER (classification IN (3, 4, 5)) AS canopy
    FROM points
    WHERE classification NOT IN (7, 18)
    GROUP BY ALL
)
SELECT * EXCLUDE (ground, canopy),
       CASE WHEN canopy > ground THEN canopy - ground WHEN ground IS NOT NULL THEN 0 END AS canopy_height
FROM cells
