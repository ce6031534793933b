-- Sightings whose plate is one character away from exactly one more frequent plate seen shortly before and after.
WITH s AS (SELECT DISTINCT car, action_time, monitor_id FROM passages WHERE action_time IS NOT NULL),
c AS (SELECT car, count(*) AS n FROM s GROUP BY car),
k AS (SELECT *, unnest(range(1, length(car) + 1)) AS i FROM c),
d AS (SELECT car, n, i, substring(car, 1, i - 1) || substring(car, i + 1) AS rest FROM k),
near AS (
  SELECT a.car, b.car AS other FROM d a JOIN d b USING (i, rest) WHERE a.car <> b.car AND b.n > a.n
  UNION SELECT a.car, b.car FROM d a JOIN c b ON a.rest = b.car WHERE b.n > a.n
  UNION SELECT a.car, b.car FROM c a JOIN d b ON b.rest = a.car WHERE b.n > a.n
),
m AS (
  SELECT s.car, s.action_time, s.monitor_id, near.other,
         epoch(s.action_time) - epoch(o.action_time) AS gap,
         coalesce(sqrt((a.easting - b.easting) ** 2 + (a.northing - b.northing) ** 2), 0) AS metres
  FROM s JOIN near USING (car) JOIN s o ON o.car = near.other
    AND o.action_time BETWEEN s.action_time - INTERVAL 1800 SECOND AND s.action_time + INTERVAL 1800 SECOND
  LEFT JOIN checkpoints a ON a.monitor_id = s.monitor_id LEFT JOIN checkpoints b ON b.monitor_id = o.monitor_id
),
f AS (
  SELECT car, action_time, monitor_id, other FROM m WHERE 18 * metres <= 5 * 260 * abs(gap) GROUP BY ALL
  HAVING bool_or(gap > 0) AND bool_or(gap < 0)
)
SELECT car, action_time, monitor_id, min(other) AS repaired_car FROM f GROUP BY ALL HAVING count(*) = 1
