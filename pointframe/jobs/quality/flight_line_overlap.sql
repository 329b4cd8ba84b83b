WITH cells AS (
    SELECT survey_id, flight_line, floor(x / 2) AS i, floor(y / 2) AS j, avg(z) AS h
    FROM points
    WHERE classification = 2
    GROUP BY ALL
)
SELECT survey_id, a.flight_line AS line_a, b.flight_line AS line_b, count(*) AS cell_count,
       avg(b.h - a.h) AS mean_dz, sqrt(avg((b.h - a.h) ** 2)) AS rms_dz, max(abs(b.h - a.h)) AS max_abs_dz
FROM cells AS a JOIN cells AS b USING (survey_id, i, j)
WHERE a.flight_line < b.flight_line
GROUP BY ALL
