-- Passages as keyless \x01-separated messages; nulls as empty fields.
SELECT CAST(NULL AS VARCHAR) AS key,
       concat_ws(chr(1),
         coalesce(strftime(date, '%Y-%m-%d'), ''), coalesce(monitor_id, ''), coalesce(camera_id, ''), coalesce(car, ''),
         coalesce(strftime(action_time AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S'), ''),
         coalesce(CAST(speed AS VARCHAR), ''), coalesce(road_id, ''), coalesce(area_id, '')) AS value
FROM passages
