-- Each vehicle's checkpoints in time order per UTC day.
SELECT car, CAST(action_time AT TIME ZONE 'UTC' AS DATE) AS day, list(monitor_id ORDER BY action_time, monitor_id) AS path
FROM passages WHERE action_time IS NOT NULL GROUP BY ALL
