WITH winners AS (
    SELECT *, lower(trim(op, ' ')) = 'delete' AS is_delete
    FROM point_edits
    WHERE is_delete
       OR (lower(trim(op, ' ')) = 'upsert'
           AND isfinite(x) AND isfinite(y) AND isfinite(z) AND classification IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY source_id, point_index ORDER BY edited_at DESC, edit_id DESC) = 1
)
SELECT source_id, point_index, x, y, z, classification, intensity, NULL::BIGINT AS edit_id
FROM points ANTI JOIN winners USING (source_id, point_index)
UNION ALL
SELECT source_id, point_index, w.x, w.y, w.z, w.classification, intensity, edit_id
FROM winners AS w LEFT JOIN points USING (source_id, point_index)
WHERE NOT is_delete
