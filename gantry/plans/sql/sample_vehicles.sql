-- The (hour, car) pairs drawn by the MD5 rule with seed 1 and a target of 100.
WITH pairs AS (
  SELECT DISTINCT date_trunc('hour', action_time AT TIME ZONE 'UTC') AS hour, car
  FROM passages
  WHERE action_time > TIMESTAMPTZ '2024-03-11 00:00:00+00' AND action_time < TIMESTAMPTZ '2024-03-12 00:00:00+00'
),
t AS (SELECT count(*) AS total FROM pairs),
h AS (
  SELECT hour, car, CAST(('0x' || left(md5('1|' || strftime(hour, '%Y-%m-%d %H') || '|' || car), 8)) AS BIGINT) AS h
  FROM pairs
)
SELECT timezone('UTC', hour) AS hour, car
FROM h, t
WHERE 100 >= total OR CAST(h AS HUGEINT) * total < CAST(100 AS HUGEINT) * 4294967296
