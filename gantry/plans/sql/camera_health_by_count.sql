-- Camera health under the count rule: normal when as many distinct cameras were seen as are registered.
WITH reg AS (SELECT DISTINCT monitor_id, camera_id FROM cameras),
obs AS (SELECT DISTINCT monitor_id, camera_id FROM passages),
seen AS (SELECT monitor_id, count(*) AS observed FROM obs GROUP BY monitor_id),
s AS (
  SELECT r.monitor_id, r.camera_id, o.camera_id IS NOT NULL AS works
  FROM reg r LEFT JOIN obs o ON r.monitor_id = o.monitor_id AND r.camera_id = o.camera_id
),
per AS (
  SELECT monitor_id, count(*) AS registered,
         list_sort(coalesce(list(camera_id) FILTER (WHERE NOT works), []::VARCHAR[])) AS faulty_cameras
  FROM s GROUP BY monitor_id
)
SELECT per.monitor_id, registered, coalesce(observed, 0) AS observed, faulty_cameras,
       coalesce(observed, 0) = registered AS is_normal
FROM per LEFT JOIN seen ON per.monitor_id = seen.monitor_id
