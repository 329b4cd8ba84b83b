WITH frames AS (
    SELECT DISTINCT ON (frame_id) *,
           list_filter(xyz, lambda p: isfinite(p.x) AND isfinite(p.y) AND isfinite(p.z)) AS echoes
    FROM sensor_frames
    WHERE received_at <= captured_at + INTERVAL 10 MINUTE
)
SELECT sensor_id, date_trunc('minute', captured_at) AS window_start, count(*) AS frame_count,
       coalesce(sum(len(xyz)), 0)::BIGINT AS point_count, coalesce(sum(len(echoes)), 0)::BIGINT AS valid_count,
       min(list_min(list_transform(echoes, lambda p: sqrt(p.x * p.x + p.y * p.y + p.z * p.z)))) AS nearest_range
FROM frames
GROUP BY 1, 2
