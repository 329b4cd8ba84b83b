WITH free AS (
    SELECT source_id, point_index, survey_id, x, y, z FROM points
), free_after_0 AS (
    SELECT * FROM free
    QUALIFY 1 < row_number() OVER (
        PARTITION BY survey_id, floor(x / 32), floor(y / 32), floor(z / 32)
        ORDER BY (x - (floor(x / 32) + 0.5) * 32) ** 2 + (y - (floor(y / 32) + 0.5) * 32) ** 2
                 + (z - (floor(z / 32) + 0.5) * 32) ** 2, source_id, point_index)
), free_after_1 AS (
    SELECT * FROM free_after_0
    QUALIFY 1 < row_number() OVER (
        PARTITION BY survey_id, floor(x / 16), floor(y / 16), floor(z / 16)
        ORDER BY (x - (floor(x / 16) + 0.5) * 16) ** 2 + (y - (floor(y / 16) + 0.5) * 16) ** 2
                 + (z - (floor(z / 16) + 0.5) * 16) ** 2, source_id, point_index)
), free_after_2 AS (
    SELECT * FROM free_after_1
    QUALIFY 1 < row_number() OVER (
        PARTITION BY survey_id, floor(x / 8), floor(y / 8), floor(z / 8)
        ORDER BY (x - (floor(x / 8) + 0.5) * 8) ** 2 + (y - (floor(y / 8) + 0.5) * 8) ** 2
                 + (z - (floor(z / 8) + 0.5) * 8) ** 2, source_id, point_index)
), free_after_3 AS (
    SELECT * FROM free_after_2
    QUALIFY 1 < row_number() OVER (
        PARTITION BY survey_id, floor(x / 4), floor(y / 4), floor(z / 4)
        ORDER BY (x - (floor(x / 4) + 0.5) * 4) ** 2 + (y - (floor(y / 4) + 0.5) * 4) ** 2
                 + (z - (floor(z / 4) + 0.5) * 4) ** 2, source_id, point_index)
), free_after_4 AS (
    SELECT * FROM free_after_3
    QUALIFY 1 < row_number() OVER (
        PARTITION BY survey_id, floor(x / 2), floor(y / 2), floor(z / 2)
        ORDER BY (x - (floor(x / 2) + 0.5) * 2) ** 2 + (y - (floor(y / 2) + 0.5) * 2) ** 2
                 + (z - (floor(z / 2) + 0.5) * 2) ** 2, source_id, point_index)
), free_after_5 AS (
    SELECT * FROM free_after_4
    QUALIFY 1 < row_number() OVER (
        PARTITION BY survey_id, floor(x / 1), floor(y / 1), floor(z / 1)
        ORDER BY (x - (floor(x / 1) + 0.5) * 1) ** 2 + (y - (floor(y / 1) + 0.5) * 1) ** 2
                 + (z - (floor(z / 1) + 0.5) * 1) ** 2, source_id, point_index)
)
SELECT source_id, point_index, survey_id, (count(*) - 1)::INTEGER AS detail_level
FROM (FROM free UNION ALL FROM free_after_0 UNION ALL FROM free_after_1 UNION ALL FROM free_after_2
      UNION ALL FROM free_after_3 UNION ALL FROM free_after_4 UNION ALL FROM free_after_5)
GROUP BY ALL
