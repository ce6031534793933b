-- Network camera-health totals under the count rule; camera totals over abnormal checkpoints only.
WITH reg AS (SELECT DISTINCT monitor_id, camera_id FROM cameras),
obs AS (SELECT DISTINCT monitor_id, camera_id FROM passages),
seen AS (SELECT monitor_id, count(*) AS observed FROM obs GROUP BY monitor_id),
per AS (
  SELECT r.monitor_id, count(*) AS registered, count(o.camera_id) AS working
  FROM reg r LEFT JOIN obs o ON r.monitor_id = o.monitor_id AND r.camera_id = o.camera_id
  GROUP BY r.monitor_id
),
j AS (SELECT per.*, coalesce(observed, 0) = registered AS normal FROM per LEFT JOIN seen ON per.monitor_id = seen.monitor_id)
SELECT count(*) FILTER (WHERE normal) AS normal_monitors,
       CAST(coalesce(sum(working) FILTER (WHERE NOT normal), 0) AS BIGINT) AS normal_cameras,
       count(*) FILTER (WHERE NOT normal) AS abnormal_monitors,
       CAST(coalesce(sum(registered - working) FILTER (WHERE NOT normal), 0) AS BIGINT) AS abnormal_cameras
FROM j
