SELECT survey_id, floor(x / 10)::BIGINT AS block_x, floor(y / 10)::BIGINT AS block_y,
       count(DISTINCT (x, y, z)) FILTER (is_pulse) AS pulse_count,
       pulse_count / 100 AS pulse_density,
       (25 - count(DISTINCT (floor(x / 2), floor(y / 2))) FILTER (is_pulse))::INTEGER AS empty_cells,
       pulse_count >= 100 AND empty_cells <= 2 AS passes
FROM (SELECT *, return_number = 1 AND classification NOT IN (7, 18) AS is_pulse FROM points)
GROUP BY 1, 2, 3
