-- Mean speed per checkpoint over 300 s windows every 5 s on the sighting time inside each message.
WITH f AS (SELECT string_split(value, chr(1)) AS f FROM passage_feed),
d AS (
  SELECT f[2] AS monitor_id,
         CASE WHEN regexp_full_match(f[6], '[+-]?[0-9]+') THEN TRY_CAST(f[6] AS INTEGER) END AS speed,
         CASE WHEN regexp_full_match(f[5], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN timezone('UTC', try_strptime(f[5], '%Y-%m-%d %H:%M:%S')) END AS t
  FROM f
),
r AS (SELECT monitor_id, speed, CAST(floor(epoch(t) / 5) AS BIGINT) AS pane FROM d WHERE t IS NOT NULL),
w AS (SELECT monitor_id, speed, (pane - k) * 5 AS ws FROM r, range(0, 60) AS kk(k)),
wm AS (SELECT max(t) - INTERVAL 1 SECOND AS wm FROM d)
SELECT monitor_id, to_timestamp(ws) AS window_start, to_timestamp(ws + 300) AS window_end, avg(speed) AS avg_speed
FROM w GROUP BY monitor_id, ws
HAVING to_timestamp(ws + 300) <= (SELECT wm FROM wm)
