WITH rings AS (
    SELECT area_id, survey_id, ring
    FROM areas
    WHERE len(ring) >= 3 AND len(list_filter(ring, lambda v: isfinite(v.x) AND isfinite(v.y))) = len(ring)
      AND area_kind = 'plot'
), edges AS (
    SELECT area_id, unnest(ring) AS a, unnest(ring[2:] || ring[:1]) AS b FROM rings
), inside AS (
    SELECT area_id, source_id, point_index, z, classification, return_number
    FROM rings JOIN points USING (survey_id) JOIN edges USING (area_id)
    WHERE classification NOT IN (7, 18) AND y BETWEEN least(a.y, b.y) AND greatest(a.y, b.y)
    GROUP BY ALL
    HAVING bool_or((b.x - a.x) * (y - a.y) = (b.y - a.y) * (x - a.x)
                   AND (x - a.x) * (x - b.x) <= 0 AND (y - a.y) * (y - b.y) <= 0)
        OR count(*) FILTER ((a.y > y) != (b.y > y) AND x - a.x < (b.x - a.x) * (y - a.y) / (b.y - a.y)) % 2 = 1
), plots AS (
    SELECT area_id, count(z) AS point_count,
           avg((classification = 5)::INTEGER) FILTER (return_number = 1) AS canopy_cover,
           avg(z) FILTER (classification = 2) AS ground_z,
           list(z ORDER BY z) FILTER (classification IN (3, 4, 5)) AS tops
    FROM rings LEFT JOIN inside USING (area_id)
    GROUP BY area_id
)
SELECT area_id, point_count, canopy_cover, ground_z,
       list_avg(tops) - ground_z AS mean_height, list_max(tops) - ground_z AS max_height,
       tops[(len(tops) + 1) // 2] - ground_z AS p50_height, tops[(19 * len(tops) + 19) // 20] - ground_z AS p95_height
FROM plots
