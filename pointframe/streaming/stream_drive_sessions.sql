WITH frames AS (
    SELECT *, captured_at > lag(captured_at) OVER (PARTITION BY sensor_id ORDER BY captured_at) + INTERVAL 30 SECOND
                  AS follows_pause
    FROM (SELECT DISTINCT ON (frame_id) * FROM sensor_frames)
), numbered AS (
    SELECT *, count(*) FILTER (follows_pause) OVER (PARTITION BY sensor_id ORDER BY captured_at) AS drive FROM frames
)
SELECT sensor_id, min(captured_at) AS started_at, max(captured_at) AS ended_at, count(*) AS frame_count,
       coalesce(sum(len(xyz)), 0)::BIGINT AS point_count,
       max(frame_no) - min(frame_no) + 1 - count(DISTINCT frame_no) AS lost_frames
FROM numbered
GROUP BY sensor_id, drive
