-- Stretches longer than 3600 s between consecutive timed passages of one camera at one checkpoint.
WITH t AS (
  SELECT monitor_id, camera_id, action_time,
         lead(action_time) OVER (PARTITION BY monitor_id, camera_id ORDER BY action_time) AS next_time
  FROM passages WHERE action_time IS NOT NULL
)
SELECT monitor_id, camera_id, action_time AS silent_from, next_time AS silent_until,
       CAST(epoch(next_time) - epoch(action_time) AS BIGINT) AS silent_seconds
FROM t WHERE next_time IS NOT NULL AND epoch(next_time) - epoch(action_time) > 3600
