WITH candidates AS (
    SELECT *, floor(y / 2)::BIGINT + unnest(range(-2, 3)) AS cell_y
    FROM (SELECT *, floor(x / 2)::BIGINT + unnest(range(-2, 3)) AS cell_x FROM points WHERE classification = 2)
), measured AS (
    SELECT *, (x - (2 * cell_x + 1)) ** 2 + (y - (2 * cell_y + 1)) ** 2 AS d2 FROM candidates
)
SELECT survey_id, cell_x, cell_y, count(*) AS neighbour_count,
       sum(z / greatest(d2, 1e-4)) / sum(1 / greatest(d2, 1e-4)) AS terrain_z
FROM measured
WHERE d2 <= 9
GROUP BY ALL
