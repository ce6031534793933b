-- Passages with ids zero-padded (never truncated).
SELECT date,
       CASE WHEN length(monitor_id) < 4 THEN lpad(monitor_id, 4, '0') ELSE monitor_id END AS monitor_id,
       CASE WHEN length(camera_id) < 5 THEN lpad(camera_id, 5, '0') ELSE camera_id END AS camera_id,
       car, action_time, speed,
       CASE WHEN length(road_id) < 2 THEN lpad(road_id, 2, '0') ELSE road_id END AS road_id,
       CASE WHEN length(area_id) < 2 THEN lpad(area_id, 2, '0') ELSE area_id END AS area_id
FROM passages
