WITH boxes AS (
    SELECT area_id, survey_id, coalesce(min_z, '-inf') AS bottom, coalesce(max_z, 'inf') AS top,
           list_min(list_transform(ring, lambda v: v.x)) AS west,
           list_max(list_transform(ring, lambda v: v.x)) AS east,
           list_min(list_transform(ring, lambda v: v.y)) AS south,
           list_max(list_transform(ring, lambda v: v.y)) AS north
    FROM areas
    WHERE len(ring) >= 3 AND len(list_filter(ring, lambda v: isfinite(v.x) AND isfinite(v.y))) = len(ring)
)
SELECT area_id, source_id, point_index, x, y, z
FROM boxes JOIN points USING (survey_id)
WHERE x BETWEEN west AND east AND y BETWEEN south AND north AND z BETWEEN bottom AND top AND NOT isnan(top)
