-- Per-vehicle funnel along route 0001..0005. The route's ids are all different,
-- so its prefix occurrences never overlap and each matching start counts.
WITH t AS (
  SELECT car, monitor_id AS m0,
         lead(monitor_id, 1) OVER w AS m1, lead(monitor_id, 2) OVER w AS m2,
         lead(monitor_id, 3) OVER w AS m3, lead(monitor_id, 4) OVER w AS m4
  FROM passages WHERE action_time IS NOT NULL
  WINDOW w AS (PARTITION BY car ORDER BY action_time, monitor_id)
),
c AS (
  SELECT car,
         count(*) FILTER (WHERE m0 = '0001') AS s1,
         count(*) FILTER (WHERE m0 = '0001' AND m1 = '0002') AS s2,
         count(*) FILTER (WHERE m0 = '0001' AND m1 = '0002' AND m2 = '0003') AS s3,
         count(*) FILTER (WHERE m0 = '0001' AND m1 = '0002' AND m2 = '0003' AND m3 = '0004') AS s4,
         count(*) FILTER (WHERE m0 = '0001' AND m1 = '0002' AND m2 = '0003' AND m3 = '0004' AND m4 = '0005') AS s5
  FROM t GROUP BY car
),
f AS (
  SELECT car, step,
         ['0001', '0001,0002', '0001,0002,0003', '0001,0002,0003,0004', '0001,0002,0003,0004,0005'][step] AS prefix,
         CAST([s1, s2, s3, s4, s5][step] AS BIGINT) AS matches,
         CAST([0, s1, s2, s3, s4][step] AS BIGINT) AS prev
  FROM c, range(1, 6) AS r(step)
)
SELECT car, CAST(step AS INTEGER) AS step, prefix, matches,
       CASE WHEN step = 1 THEN NULL
            WHEN matches = 0 OR prev = 0 THEN 0.0
            ELSE ((200 * matches + prev) // (2 * prev)) / 100.0 END AS rate
FROM f
