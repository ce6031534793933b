-- Trips under way at every full minute; unreadable plates name no vehicle.
WITH t AS (
  SELECT *, coalesce(epoch(action_time) - epoch(lag(action_time) OVER w) > 1800, true) AS new_trip
  FROM passages WHERE action_time IS NOT NULL AND car <> '未识别'
  WINDOW w AS (PARTITION BY car ORDER BY action_time)
), n AS (
  SELECT *, sum(new_trip::INT) OVER (PARTITION BY car ORDER BY action_time) AS trip FROM t
), e AS (
  SELECT car, min(action_time) AS start_time, max(action_time) AS end_time FROM n GROUP BY car, trip
), m AS (
  SELECT unnest(generate_series(date_trunc('minute', min(start_time)), date_trunc('minute', max(end_time)), INTERVAL 1 MINUTE)) AS minute
  FROM e
)
SELECT minute, count(car) AS vehicles
FROM m LEFT JOIN e ON minute >= start_time AND minute <= end_time
GROUP BY minute
