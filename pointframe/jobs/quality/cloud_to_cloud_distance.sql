WITH clean AS (
    SELECT * FROM points WHERE classification NOT IN (7, 18)
), later AS (
    SELECT * FROM clean
    JOIN (SELECT DISTINCT survey_id, earlier_survey_id FROM sources WHERE earlier_survey_id IS NOT NULL)
        USING (survey_id)
), earlier AS (
    SELECT survey_id, x, y, z, floor(x / 6) + unnest([-1, 0, 1]) AS band FROM clean
), nearest AS (
    SELECT source_id, point_index, earlier_survey_id,
           min((l.x - e.x) * (l.x - e.x) + (l.y - e.y) * (l.y - e.y) + (l.z - e.z) * (l.z - e.z)) AS d2
    FROM later AS l JOIN earlier AS e ON e.survey_id = l.earlier_survey_id AND floor(l.x / 6) = e.band
    GROUP BY ALL
    HAVING d2 <= 25
)
SELECT source_id, point_index, earlier_survey_id, sqrt(d2) AS nearest_distance, d2 IS NULL OR d2 > 4 AS is_changed
FROM later LEFT JOIN nearest USING (source_id, point_index, earlier_survey_id)
