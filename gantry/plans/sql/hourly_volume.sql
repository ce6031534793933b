-- Distinct vehicles per UTC hour strictly within 2024-03-11, their total and the fraction for a target of 100.
WITH pairs AS (
  SELECT DISTINCT date_trunc('hour', action_time AT TIME ZONE 'UTC') AS hour, car
  FROM passages
  WHERE action_time > TIMESTAMPTZ '2024-03-11 00:00:00+00' AND action_time < TIMESTAMPTZ '2024-03-12 00:00:00+00'
),
h AS (SELECT hour, count(*) AS vehicles FROM pairs GROUP BY hour),
t AS (SELECT CAST(sum(vehicles) AS BIGINT) AS total FROM h)
SELECT timezone('UTC', h.hour) AS hour, vehicles, total,
       CASE WHEN 100 >= total THEN 1.0 ELSE ((2 * 100000 * 100 + total) // (2 * total)) / 100000.0 END AS fraction
FROM h, t
