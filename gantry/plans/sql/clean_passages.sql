-- Distinct passages with repaired plates and ids, filed under the day of the sighting.
SELECT DISTINCT coalesce(CAST(action_time AS DATE), date) AS date,
       lpad(monitor_id, greatest(4, length(monitor_id))::INT, '0') AS monitor_id,
       lpad(camera_id, greatest(5, length(camera_id))::INT, '0') AS camera_id,
       translate(trim(car, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS car,
       action_time, speed,
       lpad(road_id, greatest(2, length(road_id))::INT, '0') AS road_id,
       lpad(area_id, greatest(2, length(area_id))::INT, '0') AS area_id
FROM passages
