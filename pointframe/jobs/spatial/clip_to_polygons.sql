WITH rings AS (
    SELECT area_id, survey_id, ring,
           list_min(list_transform(ring, lambda v: v.x)) AS west,
           list_max(list_transform(ring, lambda v: v.x)) AS east,
           list_min(list_transform(ring, lambda v: v.y)) AS south,
           list_max(list_transform(ring, lambda v: v.y)) AS north
    FROM areas
    WHERE len(ring) >= 3 AND len(list_filter(ring, lambda v: isfinite(v.x) AND isfinite(v.y))) = len(ring)
), edges AS (
    SELECT area_id, unnest(ring) AS a, unnest(ring[2:] || ring[:1]) AS b FROM rings
)
SELECT area_id, source_id, point_index, x, y, z, classification
FROM rings JOIN points USING (survey_id) JOIN edges USING (area_id)
WHERE x BETWEEN west AND east AND y BETWEEN least(a.y, b.y) AND greatest(a.y, b.y)
GROUP BY ALL
HAVING bool_or((b.x - a.x) * (y - a.y) = (b.y - a.y) * (x - a.x)
                   AND (x - a.x) * (x - b.x) <= 0 AND (y - a.y) * (y - b.y) <= 0)
        OR count(*) FILTER ((a.y > y) != (b.y > y) AND x - a.x < (b.x - a.x) * (y - a.y) / (b.y - a.y)) % 2 = 1
