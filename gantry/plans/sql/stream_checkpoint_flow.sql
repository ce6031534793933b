-- Records per checkpoint in 300 s tumbling windows of record time, windows closed by the final watermark.
WITH f AS (SELECT timestamp AS t, string_split(value, chr(1)) AS f FROM passage_feed),
r AS (SELECT f[2] AS monitor_id, CAST(floor(epoch(t) / 300) AS BIGINT) * 300 AS ws FROM f),
wm AS (SELECT max(timestamp) - INTERVAL 1 SECOND AS wm FROM passage_feed)
SELECT monitor_id, to_timestamp(ws) AS window_start, to_timestamp(ws + 300) AS window_end, count(*) AS flow
FROM r GROUP BY monitor_id, ws
HAVING to_timestamp(ws + 300) <= (SELECT wm FROM wm)
