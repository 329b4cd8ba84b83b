WITH cells AS (
    SELECT survey_id, floor(x / 2)::BIGINT AS i, floor(y / 2)::BIGINT AS j, floor(min(z) * 1000 + 0.5)::BIGINT AS mm
    FROM points
    WHERE classification = 2
    GROUP BY ALL
), gradients AS (
    SELECT c.survey_id, c.i AS cell_x, c.j AS cell_y,
           sum(n.mm * (n.i - c.i) * if(n.j = c.j, 2, 1)) / 16000 AS p,
           sum(n.mm * (n.j - c.j) * if(n.i = c.i, 2, 1)) / 16000 AS q
    FROM cells AS c JOIN cells AS n ON n.survey_id = c.survey_id AND abs(n.i - c.i) <= 1 AND abs(n.j - c.j) <= 1
    GROUP BY c.survey_id, c.i, c.j
    HAVING count(*) = 9
)
SELECT survey_id, cell_x, cell_y, degrees(atan(sqrt(p * p + q * q))) AS slope,
       CASE WHEN p != 0 OR q != 0 THEN (degrees(atan2(-p, -q)) + 360) % 360 END AS aspect,
       greatest((sqrt(0.5) + (p - q) / 2) / sqrt(1 + p * p + q * q), 0) AS hillshade
FROM gradients
