-- Stretches in which speed losses against the usual of the hour add up to 150 km/h or more.
WITH r AS (SELECT DISTINCT * FROM passages WHERE action_time IS NOT NULL AND speed IS NOT NULL),
h AS (SELECT *, hour(timezone('UTC', CAST(action_time AS TIMESTAMPTZ))) AS h FROM r),
u AS (SELECT monitor_id, h, CAST(trunc(sum(speed) / count(*)) AS BIGINT) AS usual FROM h GROUP BY ALL),
m AS (
  SELECT monitor_id, action_time, sum(usual - 10 - speed) AS loss, count(*) AS n
  FROM h JOIN u USING (monitor_id, h) GROUP BY ALL
),
s AS (
  SELECT *, sum(loss) OVER w AS total, sum(n) OVER w AS upto FROM m WINDOW w AS (PARTITION BY monitor_id ORDER BY action_time)
),
l AS (
  SELECT *, total - least(0, min(total) OVER (PARTITION BY monitor_id ORDER BY action_time)) AS level FROM s
),
g AS (
  SELECT *, count(*) FILTER (level = 0) OVER (PARTITION BY monitor_id ORDER BY action_time) AS stretch FROM l
),
i AS (
  SELECT monitor_id, min(action_time) AS start_time, max(level) AS severity, min(upto - n) AS before,
         arg_min({'t': action_time, 'u': upto}, {'l': -level, 't': action_time}) AS worst
  FROM g WHERE level > 0 GROUP BY monitor_id, stretch HAVING max(level) >= 150
)
SELECT monitor_id, start_time, worst.t AS end_time, CAST(severity AS BIGINT) AS severity, CAST(worst.u - before AS BIGINT) AS passages
FROM i
