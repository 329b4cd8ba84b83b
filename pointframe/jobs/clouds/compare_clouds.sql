WITH paired AS (
    SELECT source_id, point_index, a.x IS NOT NULL AS in_archive, r.present IS NOT NULL AS in_rerun,
           CASE WHEN isfinite(r.x) AND isfinite(r.y) AND isfinite(r.z)
                THEN greatest(abs(r.x - a.x), abs(r.y - a.y), abs(r.z - a.z)) END AS deviation
    FROM points AS a FULL JOIN (SELECT *, true AS present FROM rerun_points) AS r USING (source_id, point_index)
), counted AS (
    SELECT source_id,
           count(DISTINCT point_index) FILTER (in_archive) AS archive_count,
           count(*) FILTER (in_rerun) AS rerun_count,
           archive_count != rerun_count AS counts_differ,
           count(*) FILTER (NOT in_rerun) AS missing_count,
           count(DISTINCT point_index) FILTER (NOT in_archive) AS extra_count,
           rerun_count - count(DISTINCT point_index) FILTER (in_rerun) AS repeat_count,
           count(*) FILTER (in_archive AND in_rerun AND (deviation IS NULL OR deviation > 0.001e0)) AS moved_count,
           max(deviation) AS max_deviation
    FROM paired
    GROUP BY source_id
)
SELECT *, missing_count + extra_count + repeat_count + moved_count = 0 AS clouds_agree
FROM counted
WHERE rerun_count > 0
