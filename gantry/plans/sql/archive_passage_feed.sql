-- Distinct passages of all valid feed records, in either layout.
WITH f AS (
  SELECT string_split(value, chr(1)) AS f FROM passage_feed WHERE len(string_split(value, chr(1))) = 8
), t AS (
  SELECT f,
         CASE WHEN regexp_full_match(f[1], '\d{4}-\d\d-\d\d') THEN try_cast(f[1] AS DATE)
              WHEN regexp_full_match(f[1], '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') THEN CAST(try_cast(f[1] AS TIMESTAMP) AS DATE)
         END AS date,
         CASE WHEN regexp_full_match(f[5], '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') THEN try_cast(f[5] AS TIMESTAMP)
              WHEN regexp_full_match(f[5], '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d \d\d:\d\d:\d\d')
                AND try_cast(f[5][:19] AS TIMESTAMP) IS NOT NULL THEN try_cast(f[5][:10] || f[5][20:] AS TIMESTAMP)
         END AS action_time,
         CASE WHEN regexp_full_match(f[6], '[+-]?\d+') THEN try_cast(f[6] AS INTEGER) END AS speed
  FROM f
)
SELECT DISTINCT date, lpad(f[2], greatest(4, length(f[2]))::INT, '0') AS monitor_id,
       lpad(f[3], greatest(5, length(f[3]))::INT, '0') AS camera_id, f[4] AS car,
       action_time AT TIME ZONE 'UTC' AS action_time, speed,
       lpad(nullif(f[7], ''), greatest(2, length(f[7]))::INT, '0') AS road_id,
       lpad(nullif(f[8], ''), greatest(2, length(f[8]))::INT, '0') AS area_id
FROM t
WHERE date IS NOT NULL AND f[2] <> '' AND f[3] <> '' AND f[4] <> ''
  AND (f[5] = '' OR action_time IS NOT NULL) AND (f[6] = '' OR speed IS NOT NULL)
