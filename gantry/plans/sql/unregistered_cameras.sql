-- Reporting (checkpoint, camera) pairs missing from the registry, with their flow.
SELECT monitor_id, camera_id, count(*) AS flow
FROM passages p
WHERE NOT EXISTS (SELECT 1 FROM cameras c WHERE c.monitor_id = p.monitor_id AND c.camera_id = p.camera_id)
GROUP BY monitor_id, camera_id
