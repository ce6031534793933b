-- Passages, first and last report of each registered camera.
WITH reg AS (SELECT DISTINCT monitor_id, camera_id FROM cameras),
t AS (
  SELECT monitor_id, camera_id, count(*) AS passages, min(action_time) AS first_seen, max(action_time) AS last_seen
  FROM passages GROUP BY monitor_id, camera_id
)
SELECT r.monitor_id, r.camera_id, coalesce(t.passages, 0) AS passages, t.first_seen, t.last_seen
FROM reg r LEFT JOIN t ON r.monitor_id = t.monitor_id AND r.camera_id = t.camera_id
