-- The registry as delivered.
SELECT monitor_id, camera_id FROM cameras
