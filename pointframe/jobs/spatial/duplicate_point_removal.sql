SELECT source_id, point_index, survey_id, x, y, z, classification,
       count(*) OVER place AS copy_count, count(DISTINCT source_id) OVER place AS source_count
FROM points
WINDOW place AS (PARTITION BY survey_id, x, y, z)
QUALIFY row_number() OVER (place ORDER BY source_id, point_index) = 1
