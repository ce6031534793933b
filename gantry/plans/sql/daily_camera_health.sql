-- Registered cameras with no passage at their checkpoint on a filed day.
WITH days AS (SELECT DISTINCT date FROM passages),
reg AS (SELECT DISTINCT monitor_id, camera_id FROM cameras),
seen AS (SELECT DISTINCT date, monitor_id, camera_id FROM passages)
SELECT d.date, r.monitor_id, r.camera_id
FROM days d CROSS JOIN reg r
WHERE NOT EXISTS (
  SELECT 1 FROM seen s WHERE s.date = d.date AND s.monitor_id = r.monitor_id AND s.camera_id = r.camera_id
)
