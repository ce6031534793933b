-- Registered cameras that never reported, per registered checkpoint (set rule).
WITH reg AS (SELECT DISTINCT monitor_id, camera_id FROM cameras),
obs AS (SELECT DISTINCT monitor_id, camera_id FROM passages),
s AS (
  SELECT r.monitor_id, r.camera_id, o.camera_id IS NOT NULL AS works
  FROM reg r LEFT JOIN obs o ON r.monitor_id = o.monitor_id AND r.camera_id = o.camera_id
)
SELECT monitor_id, count(*) AS registered, count(*) FILTER (WHERE works) AS working,
       list_sort(coalesce(list(camera_id) FILTER (WHERE NOT works), []::VARCHAR[])) AS faulty_cameras,
       count(*) FILTER (WHERE NOT works) = 0 AS is_normal
FROM s GROUP BY monitor_id
