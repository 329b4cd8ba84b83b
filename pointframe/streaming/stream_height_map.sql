WITH poses AS (
    SELECT DISTINCT * FROM sensor_poses WHERE isfinite(x) AND isfinite(y) AND isfinite(z) AND isfinite(yaw)
), placed AS (
    SELECT captured_at, x, y, z, radians(yaw) AS heading, unnest(xyz) AS p
    FROM (SELECT DISTINCT ON (frame_id) * FROM sensor_frames) AS f
    ASOF JOIN poses ON f.sensor_id = poses.sensor_id AND captured_at >= measured_at
    WHERE captured_at <= measured_at + INTERVAL 1 SECOND
)
SELECT floor((x + p.x * cos(heading) - p.y * sin(heading)) / 5)::BIGINT AS cell_x,
       floor((y + p.x * sin(heading) + p.y * cos(heading)) / 5)::BIGINT AS cell_y,
       count(*) AS point_count, min(z + p.z) AS min_z, max(z + p.z) AS max_z, max(captured_at) AS last_seen_at
FROM placed
WHERE isfinite(p.x) AND isfinite(p.y) AND isfinite(p.z)
GROUP BY ALL
