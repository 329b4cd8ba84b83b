WITH poses AS (
    SELECT DISTINCT sensor_id, epoch_us(measured_at) AS t, x, y, z, yaw
    FROM sensor_poses
    WHERE isfinite(x) AND isfinite(y) AND isfinite(z) AND isfinite(yaw)
), frames AS (
    SELECT DISTINCT ON (frame_id) frame_id, sensor_id, epoch_us(captured_at) AS t, xyz FROM sensor_frames
), placed AS (
    SELECT frame_id, xyz, if(b.t = a.t, 0, (f.t - a.t) / (b.t - a.t)) AS share,
           a.x + share * (b.x - a.x) AS east, a.y + share * (b.y - a.y) AS north, a.z + share * (b.z - a.z) AS up,
           radians(a.yaw + share * (b.yaw - a.yaw - 360 * floor((b.yaw - a.yaw + 180) / 360))) AS heading
    FROM frames AS f
    ASOF JOIN poses AS a ON f.sensor_id = a.sensor_id AND f.t >= a.t
    ASOF JOIN poses AS b ON f.sensor_id = b.sensor_id AND f.t <= b.t
    WHERE f.t - a.t <= 1000000 AND b.t - f.t <= 1000000
)
SELECT frame_id, point_index,
       east + p.x * cos(heading) - p.y * sin(heading) AS map_x,
       north + p.x * sin(heading) + p.y * cos(heading) AS map_y,
       up + p.z AS map_z
FROM (SELECT * EXCLUDE (xyz), generate_subscripts(xyz, 1) - 1 AS point_index, unnest(xyz) AS p FROM placed)
WHERE isfinite(p.x) AND isfinite(p.y) AND isfinite(p.z)
