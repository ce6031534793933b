-- Distinct (checkpoint, camera) pairs seen in passages.
SELECT DISTINCT monitor_id, camera_id FROM passages
