WITH rings AS (
    SELECT area_id, survey_id, ring
    FROM areas
    WHERE len(ring) >= 3 AND len(list_filter(ring, lambda v: isfinite(v.x) AND isfinite(v.y))) = len(ring)
      AND area_kind = 'building'
), edges AS (
    SELECT area_id, unnest(ring) AS a, unnest(ring[2:] || ring[:1]) AS b FROM rings
), pairs AS (
    SELECT * FROM rings JOIN points USING (survey_id) JOIN edges USING (area_id)
), roof AS (
    SELECT area_id, source_id, point_index, z
    FROM pairs
    WHERE classification = 6
    GROUP BY ALL
    HAVING bool_or((b.x - a.x) * (y - a.y) = (b.y - a.y) * (x - a.x)
                   AND (x - a.x) * (x - b.x) <= 0 AND (y - a.y) * (y - b.y) <= 0)
        OR count(*) FILTER ((a.y > y) != (b.y > y) AND x - a.x < (b.x - a.x) * (y - a.y) / (b.y - a.y)) % 2 = 1
), ground AS (
    SELECT DISTINCT area_id, source_id, point_index, z
    FROM (SELECT *, b.x - a.x AS dx, b.y - a.y AS dy,
                 if(a = b, 0, least(greatest(((x - a.x) * dx + (y - a.y) * dy) / (dx * dx + dy * dy), 0), 1)) AS t
          FROM pairs)
    WHERE classification = 2 AND (x - a.x - t * dx) ** 2 + (y - a.y - t * dy) ** 2 <= 9
), footprints AS (
    SELECT area_id, abs(sum((a.x - b.x) * ((a.y - ring[1].y) + (b.y - ring[1].y)))) / 2 AS footprint_area
    FROM rings JOIN edges USING (area_id)
    GROUP BY area_id
)
SELECT area_id, coalesce(r.n, 0) AS roof_count, coalesce(g.n, 0) AS ground_count, r.z AS roof_z, g.z AS ground_z,
       r.z - g.z AS building_height, footprint_area, footprint_area * (r.z - g.z) AS building_volume
FROM footprints
LEFT JOIN (SELECT area_id, count(*) AS n, median(z) AS z FROM roof GROUP BY area_id) AS r USING (area_id)
LEFT JOIN (SELECT area_id, count(*) AS n, median(z) AS z FROM ground GROUP BY area_id) AS g USING (area_id)
