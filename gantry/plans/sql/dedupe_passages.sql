-- Distinct passages over all eight columns.
SELECT DISTINCT date, monitor_id, camera_id, car, action_time, speed, road_id, area_id FROM passages
