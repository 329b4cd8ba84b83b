WITH located AS (
    SELECT *, floor(x / 2)::BIGINT AS i, floor(y / 2)::BIGINT AS j, classification IN (7, 18) AS is_noise FROM points
), surface_0 AS (
    SELECT survey_id, i, j, min(z) AS h FROM located WHERE NOT is_noise GROUP BY ALL
), windows AS (
    SELECT survey_id, own_i, own_j, own_i + di AS i, own_j + dj AS j, greatest(abs(di), abs(dj)) AS reach
    FROM (SELECT *, unnest(range(-4, 5)) AS dj
          FROM (SELECT survey_id, i AS own_i, j AS own_j, unnest(range(-4, 5)) AS di FROM surface_0))
), eroded_1(survey_id, i, j, h) AS (
    SELECT survey_id, own_i, own_j, min(h) FROM windows NATURAL JOIN surface_0 WHERE reach <= 1 GROUP BY ALL
), surface_1(survey_id, i, j, h) AS (
    SELECT survey_id, own_i, own_j, max(h) FROM windows NATURAL JOIN eroded_1 WHERE reach <= 1 GROUP BY ALL
), eroded_2(survey_id, i, j, h) AS (
    SELECT survey_id, own_i, own_j, min(h) FROM windows NATURAL JOIN surface_1 WHERE reach <= 2 GROUP BY ALL
), surface_2(survey_id, i, j, h) AS (
    SELECT survey_id, own_i, own_j, max(h) FROM windows NATURAL JOIN eroded_2 WHERE reach <= 2 GROUP BY ALL
), eroded_3(survey_id, i, j, h) AS (
    SELECT survey_id, own_i, own_j, min(h) FROM windows NATURAL JOIN surface_2 WHERE reach <= 4 GROUP BY ALL
), surface_3(survey_id, i, j, h) AS (
    SELECT survey_id, own_i, own_j, max(h) FROM windows NATURAL JOIN eroded_3 WHERE reach <= 4 GROUP BY ALL
)
SELECT source_id, point_index, if(is_noise, NULL, c.h) AS surface_z,
       NOT is_noise AND z - a.h <= 0.5 AND z - b.h <= 1 AND z - c.h <= 2 AS is_ground
FROM located
LEFT JOIN surface_1 AS a USING (survey_id, i, j)
LEFT JOIN surface_2 AS b USING (survey_id, i, j)
LEFT JOIN surface_3 AS c USING (survey_id, i, j)
