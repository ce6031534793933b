-- Mean speed per checkpoint over 300 s windows every 5 s on sighting time.
WITH r AS (SELECT monitor_id, speed, CAST(floor(epoch(action_time) / 5) AS BIGINT) AS pane FROM passages WHERE action_time IS NOT NULL),
w AS (SELECT monitor_id, speed, (pane - k) * 5 AS ws FROM r, range(0, 60) AS kk(k))
SELECT monitor_id, to_timestamp(ws) AS window_start, to_timestamp(ws + 300) AS window_end, avg(speed) AS avg_speed
FROM w GROUP BY monitor_id, ws
