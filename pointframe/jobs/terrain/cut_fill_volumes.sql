WITH pairs AS (
    SELECT DISTINCT survey_id, earlier_survey_id FROM sources WHERE earlier_survey_id IS NOT NULL
), cells AS (
    SELECT survey_id, floor(x / 2) AS i, floor(y / 2) AS j, min(z) AS h
    FROM points
    WHERE classification = 2
    GROUP BY ALL
), changes AS (
    SELECT later.survey_id, earlier.survey_id AS earlier_survey_id, later.h - earlier.h AS dz
    FROM cells AS later JOIN cells AS earlier USING (i, j)
)
SELECT survey_id, earlier_survey_id, count(dz) AS cell_count,
       count(*) FILTER (dz < -0.25) AS cut_cells, count(*) FILTER (dz > 0.25) AS fill_cells,
       coalesce(4 * sum(-dz) FILTER (dz < -0.25), 0) AS cut_volume,
       coalesce(4 * sum(dz) FILTER (dz > 0.25), 0) AS fill_volume,
       avg(dz) AS mean_dz
FROM pairs LEFT JOIN changes USING (survey_id, earlier_survey_id)
GROUP BY ALL
