WITH RECURSIVE cells AS (
    SELECT survey_id, floor(x)::BIGINT AS i, floor(y)::BIGINT AS j, max(z) AS top, min(z) AS bottom, count(*) AS n
    FROM points
    WHERE classification = 5
    GROUP BY ALL
), pointers AS (
    SELECT c.*, up.i AS up_i, up.j AS up_j
    FROM cells AS c JOIN cells AS up ON up.survey_id = c.survey_id AND abs(up.i - c.i) <= 2 AND abs(up.j - c.j) <= 2
    QUALIFY row_number() OVER (PARTITION BY c.survey_id, c.i, c.j ORDER BY up.top DESC, up.i, up.j) = 1
), crowns AS (
    SELECT *, i AS cell_x, j AS cell_y, top AS top_z FROM pointers WHERE i = up_i AND j = up_j
    UNION ALL
    SELECT p.*, cell_x, cell_y, top_z
    FROM pointers AS p JOIN crowns AS c ON p.survey_id = c.survey_id AND p.up_i = c.i AND p.up_j = c.j
    WHERE p.i != p.up_i OR p.j != p.up_j
)
SELECT survey_id, cell_x, cell_y, top_z, count(*) AS crown_cells, sum(n)::BIGINT AS point_count, min(bottom) AS min_z
FROM crowns
GROUP BY ALL
