WITH tiles AS (
    SELECT DISTINCT survey_id, floor(x / 50)::BIGINT AS tile_x, floor(y / 50)::BIGINT AS tile_y FROM points
)
SELECT survey_id, tile_x, tile_y, source_id, point_index,
       tile_x != floor(x / 50) OR tile_y != floor(y / 50) AS is_buffer
FROM tiles JOIN points USING (survey_id)
WHERE x >= 50 * tile_x - 5 AND x < 50 * tile_x + 55 AND y >= 50 * tile_y - 5 AND y < 50 * tile_y + 55
