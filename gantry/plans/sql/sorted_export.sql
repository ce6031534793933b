-- All passages numbered in the export order (time first, nulls first).
SELECT row_number() OVER (ORDER BY action_time NULLS FIRST, monitor_id NULLS FIRST, camera_id NULLS FIRST,
         car NULLS FIRST, speed NULLS FIRST, road_id NULLS FIRST, area_id NULLS FIRST, date NULLS FIRST) AS position,
       date, monitor_id, camera_id, car, action_time, speed, road_id, area_id
FROM passages
