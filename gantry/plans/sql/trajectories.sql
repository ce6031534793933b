-- Each vehicle's checkpoints in time order.
SELECT car, list(monitor_id ORDER BY action_time, monitor_id) AS path
FROM passages WHERE action_time IS NOT NULL GROUP BY car
