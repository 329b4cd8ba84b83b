WITH edits AS (
    SELECT *, lower(trim(op, ' ')) AS verb FROM point_edits
), valid AS (
    SELECT source_id, point_index, edit_id, edited_at, false AS is_deleted, x, y, z, classification
    FROM edits
    WHERE verb = 'upsert' AND isfinite(x) AND isfinite(y) AND isfinite(z) AND classification IS NOT NULL
    UNION ALL
    SELECT source_id, point_index, edit_id, edited_at, true, NULL, NULL, NULL, NULL FROM edits WHERE verb = 'delete'
)
SELECT * FROM valid
QUALIFY row_number() OVER (PARTITION BY source_id, point_index ORDER BY edited_at DESC, edit_id DESC) = 1
