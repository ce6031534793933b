-- Plates in two or more areas within one 600 s tumbling window of record time.
WITH f AS (SELECT timestamp AS t, string_split(value, chr(1)) AS f FROM passage_feed),
r AS (SELECT f[4] AS car, f[8] AS area_id, CAST(floor(epoch(t) / 600) AS BIGINT) * 600 AS ws FROM f),
wm AS (SELECT max(timestamp) - INTERVAL 1 SECOND AS wm FROM passage_feed)
SELECT car, to_timestamp(ws) AS window_start, to_timestamp(ws + 600) AS window_end, list_sort(list(DISTINCT area_id)) AS areas
FROM r WHERE car IS NOT NULL AND area_id IS NOT NULL
GROUP BY car, ws
HAVING count(DISTINCT area_id) >= 2 AND to_timestamp(ws + 600) <= (SELECT wm FROM wm)
