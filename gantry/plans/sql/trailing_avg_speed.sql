-- Truncated integer mean speed per checkpoint over the trailing 3000 s, every 5 s of record time.
WITH f AS (SELECT timestamp AS t, string_split(value, chr(1)) AS f FROM passage_feed),
r AS (
  SELECT f[2] AS monitor_id,
         CASE WHEN regexp_full_match(f[6], '[+-]?[0-9]+') THEN TRY_CAST(f[6] AS INTEGER) END AS speed,
         CAST(floor(epoch(t) / 5) AS BIGINT) AS pane
  FROM f
),
w AS (SELECT monitor_id, speed, (pane + 1 + k) * 5 AS we FROM r, range(0, 600) AS kk(k)),
wm AS (SELECT max(timestamp) - INTERVAL 1 SECOND AS wm FROM passage_feed)
SELECT monitor_id, to_timestamp(we) AS window_end, CAST(trunc(sum(speed) / count(speed)) AS BIGINT) AS avg_speed
FROM w GROUP BY monitor_id, we
HAVING to_timestamp(we) <= (SELECT wm FROM wm)
