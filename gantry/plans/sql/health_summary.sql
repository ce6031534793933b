-- Network camera-health totals (set rule).
WITH reg AS (SELECT DISTINCT monitor_id, camera_id FROM cameras),
obs AS (SELECT DISTINCT monitor_id, camera_id FROM passages),
per AS (
  SELECT r.monitor_id, count(*) AS registered, count(o.camera_id) AS working
  FROM reg r LEFT JOIN obs o ON r.monitor_id = o.monitor_id AND r.camera_id = o.camera_id
  GROUP BY r.monitor_id
)
SELECT count(*) FILTER (WHERE working = registered) AS normal_monitors,
       CAST(coalesce(sum(working), 0) AS BIGINT) AS normal_cameras,
       count(*) FILTER (WHERE working <> registered) AS abnormal_monitors,
       CAST(coalesce(sum(registered - working), 0) AS BIGINT) AS abnormal_cameras
FROM per
