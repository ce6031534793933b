-- Mean speed per checkpoint over 300 s windows every 5 s on record time, windows closed by the final watermark.
WITH f AS (SELECT timestamp AS t, string_split(value, chr(1)) AS f FROM passage_feed),
r AS (
  SELECT f[2] AS monitor_id,
         CASE WHEN regexp_full_match(f[6], '[+-]?[0-9]+') THEN TRY_CAST(f[6] AS INTEGER) END AS speed,
         CAST(floor(epoch(t) / 5) AS BIGINT) AS pane
  FROM f
),
w AS (SELECT monitor_id, speed, (pane - k) * 5 AS ws FROM r, range(0, 60) AS kk(k)),
wm AS (SELECT max(timestamp) - INTERVAL 1 SECOND AS wm FROM passage_feed)
SELECT monitor_id, to_timestamp(ws) AS window_start, to_timestamp(ws + 300) AS window_end, avg(speed) AS avg_speed
FROM w GROUP BY monitor_id, ws
HAVING to_timestamp(ws + 300) <= (SELECT wm FROM wm)
