WITH located AS (
    SELECT *, floor(x / 2)::BIGINT AS voxel_x, floor(y / 2)::BIGINT AS voxel_y, floor(z / 2)::BIGINT AS voxel_z,
           count(*) OVER (PARTITION BY survey_id, voxel_x, voxel_y, voxel_z, classification) AS votes
    FROM points
    WHERE classification NOT IN (7, 18)
)
SELECT survey_id, voxel_x, voxel_y, voxel_z, count(*) AS point_count, avg(x) AS x, avg(y) AS y, avg(z) AS z,
       avg(intensity) AS mean_intensity, first(classification ORDER BY votes DESC, classification) AS classification
FROM located
GROUP BY survey_id, voxel_x, voxel_y, voxel_z
