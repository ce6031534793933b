-- Closed 300 s windows whose mean speed is below half the checkpoint's usual speed at that UTC hour.
WITH f AS (SELECT timestamp AS t, string_split(value, chr(1)) AS f FROM passage_feed),
r AS (
  SELECT f[2] AS monitor_id,
         CASE WHEN regexp_full_match(f[6], '[+-]?[0-9]+') THEN TRY_CAST(f[6] AS INTEGER) END AS speed,
         CAST(floor(epoch(t) / 5) AS BIGINT) AS pane
  FROM f
),
w AS (SELECT monitor_id, speed, (pane - k) * 5 AS ws FROM r, range(0, 60) AS kk(k)),
wm AS (SELECT max(timestamp) - INTERVAL 1 SECOND AS wm FROM passage_feed),
s AS (
  SELECT monitor_id, ws, avg(speed) AS avg_speed FROM w GROUP BY monitor_id, ws
  HAVING to_timestamp(ws + 300) <= (SELECT wm FROM wm)
),
u AS (
  SELECT monitor_id, CAST(floor(epoch(action_time) / 3600) AS BIGINT) % 24 AS hour, avg(speed) AS usual_speed
  FROM passages WHERE action_time IS NOT NULL GROUP BY ALL
)
SELECT monitor_id, to_timestamp(ws) AS window_start, to_timestamp(ws + 300) AS window_end, avg_speed, usual_speed
FROM s JOIN u USING (monitor_id) WHERE hour = ws // 3600 % 24 AND avg_speed < 0.5 * usual_speed
