-- Tracks of drawn vehicles with each passage once per drawn hour.
WITH rows AS (
  SELECT * FROM passages
  WHERE action_time > TIMESTAMPTZ '2024-03-11 00:00:00+00' AND action_time < TIMESTAMPTZ '2024-03-12 00:00:00+00'
),
pairs AS (SELECT DISTINCT date_trunc('hour', action_time AT TIME ZONE 'UTC') AS hour, car FROM rows),
t AS (SELECT count(*) AS total FROM pairs),
drawn AS (
  SELECT hour, car FROM pairs, t
  WHERE 100 >= total
     OR CAST(CAST(('0x' || left(md5('1|' || strftime(hour, '%Y-%m-%d %H') || '|' || car), 8)) AS BIGINT) AS HUGEINT) * total
        < CAST(100 AS HUGEINT) * 4294967296
)
SELECT r.car,
       list({'date': r.date, 'monitor_id': r.monitor_id, 'camera_id': r.camera_id, 'car': r.car, 'action_time': r.action_time,
             'speed': r.speed, 'road_id': r.road_id, 'area_id': r.area_id}
            ORDER BY r.action_time NULLS FIRST, r.date NULLS FIRST, r.monitor_id NULLS FIRST, r.camera_id NULLS FIRST,
                     r.car NULLS FIRST, r.speed NULLS FIRST, r.road_id NULLS FIRST, r.area_id NULLS FIRST) AS track
FROM rows r JOIN drawn d ON r.car = d.car
GROUP BY r.car
