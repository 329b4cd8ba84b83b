WITH ground AS (
    SELECT survey_id, x, y, z, floor(x / 11) + unnest([-1, 0, 1]) AS band FROM points WHERE classification = 2
), nearest AS (
    SELECT source_id, point_index, min([(p.x - g.x) * (p.x - g.x) + (p.y - g.y) * (p.y - g.y), g.z])[2] AS ground_z
    FROM points AS p JOIN ground AS g ON p.survey_id = g.survey_id AND floor(p.x / 11) = g.band
    WHERE (p.x - g.x) * (p.x - g.x) + (p.y - g.y) * (p.y - g.y) <= 100
    GROUP BY ALL
)
SELECT source_id, point_index, ground_z, z - ground_z AS above_ground
FROM points LEFT JOIN nearest USING (source_id, point_index)
