WITH gridded AS (
    SELECT source_id, point_index, survey_id,
           least(floor(x) - min(floor(x)) OVER survey, 2147483647)::BIGINT AS i,
           least(floor(y) - min(floor(y)) OVER survey, 2147483647)::BIGINT AS j
    FROM points
    WINDOW survey AS (PARTITION BY survey_id)
), coded AS (
    SELECT source_id, point_index, survey_id,
           list_sum(list_transform(range(31), lambda k: (((i >> k) & 1) + 2 * ((j >> k) & 1)) << (2 * k)))::BIGINT
               AS morton_code
    FROM gridded
)
SELECT *, row_number() OVER (PARTITION BY survey_id ORDER BY morton_code, source_id, point_index) - 1 AS out_index,
       out_index // 1000 AS block_no
FROM coded
