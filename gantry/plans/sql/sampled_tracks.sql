-- Every in-range passage of each drawn vehicle, as one ordered track.
WITH rows AS (
  SELECT * FROM passages
  WHERE action_time > TIMESTAMPTZ '2024-03-11 00:00:00+00' AND action_time < TIMESTAMPTZ '2024-03-12 00:00:00+00'
),
pairs AS (SELECT DISTINCT date_trunc('hour', action_time AT TIME ZONE 'UTC') AS hour, car FROM rows),
t AS (SELECT count(*) AS total FROM pairs),
drawn AS (
  SELECT DISTINCT car FROM pairs, t
  WHERE 100 >= total
     OR CAST(CAST(('0x' || left(md5('1|' || strftime(hour, '%Y-%m-%d %H') || '|' || car), 8)) AS BIGINT) AS HUGEINT) * total
        < CAST(100 AS HUGEINT) * 4294967296
)
SELECT car,
       list({'date': date, 'monitor_id': monitor_id, 'camera_id': camera_id, 'car': car, 'action_time': action_time,
             'speed': speed, 'road_id': road_id, 'area_id': area_id}
            ORDER BY action_time NULLS FIRST, date NULLS FIRST, monitor_id NULLS FIRST, camera_id NULLS FIRST,
                     car NULLS FIRST, speed NULLS FIRST, road_id NULLS FIRST, area_id NULLS FIRST) AS track
FROM rows WHERE car IN (SELECT car FROM drawn)
GROUP BY car
