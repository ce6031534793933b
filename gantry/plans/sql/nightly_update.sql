-- Repaired rows of each source and day, and the distinct ones that no earlier source holds.
WITH lines AS (
  WITH l AS (
    SELECT file_name, line_no,
           CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS t
    FROM passage_lines
  ),
  f AS (SELECT file_name, line_no, string_split(t, chr(1)) AS f FROM l WHERE t <> ''),
  c AS (
    SELECT file_name, line_no, f,
      CASE
        WHEN len(f) <> 8 THEN 'field_count'
        WHEN NOT regexp_full_match(f[1], '[0-9]{4}-[0-9]{2}-[0-9]{2}') OR try_strptime(f[1], '%Y-%m-%d') IS NULL THEN 'bad_date'
        WHEN f[2] = '' OR f[3] = '' OR f[4] = '' THEN 'empty_id'
        WHEN f[5] <> '' AND (NOT regexp_full_match(f[5], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                             OR try_strptime(f[5], '%Y-%m-%d %H:%M:%S') IS NULL) THEN 'bad_time'
        WHEN f[6] <> '' AND (NOT regexp_full_match(f[6], '[+-]?[0-9]+') OR TRY_CAST(f[6] AS INTEGER) IS NULL) THEN 'bad_speed'
      END AS reject_reason
    FROM f
  )
  SELECT file_name, line_no,
    CASE WHEN reject_reason IS NULL THEN CAST(strptime(f[1], '%Y-%m-%d') AS DATE) END AS date,
    CASE WHEN reject_reason IS NULL THEN f[2] END AS monitor_id,
    CASE WHEN reject_reason IS NULL THEN f[3] END AS camera_id,
    CASE WHEN reject_reason IS NULL THEN f[4] END AS car,
    CASE WHEN reject_reason IS NULL AND f[5] <> '' THEN timezone('UTC', strptime(f[5], '%Y-%m-%d %H:%M:%S')) END AS action_time,
    CASE WHEN reject_reason IS NULL AND f[6] <> '' THEN CAST(f[6] AS INTEGER) END AS speed,
    CASE WHEN reject_reason IS NULL AND f[7] <> '' THEN f[7] END AS road_id,
    CASE WHEN reject_reason IS NULL AND f[8] <> '' THEN f[8] END AS area_id,
    reject_reason
  FROM c
), records AS (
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
  SELECT date, lpad(f[2], greatest(4, length(f[2]))::INT, '0') AS monitor_id,
         lpad(f[3], greatest(5, length(f[3]))::INT, '0') AS camera_id, f[4] AS car,
         action_time AT TIME ZONE 'UTC' AS action_time, speed,
         lpad(nullif(f[7], ''), greatest(2, length(f[7]))::INT, '0') AS road_id,
         lpad(nullif(f[8], ''), greatest(2, length(f[8]))::INT, '0') AS area_id
  FROM t
  WHERE date IS NOT NULL AND f[2] <> '' AND f[3] <> '' AND f[4] <> ''
    AND (f[5] = '' OR action_time IS NOT NULL) AND (f[6] = '' OR speed IS NOT NULL)
), rows AS (
  SELECT 1 AS place, 'table' AS source, date, monitor_id, camera_id, car, action_time, speed, road_id, area_id FROM passages
  UNION ALL
  SELECT 2, 'files', date, monitor_id, camera_id, car, action_time, speed, road_id, area_id FROM lines WHERE reject_reason IS NULL
  UNION ALL
  SELECT 3, 'feed', * FROM records
), repaired AS (
  SELECT place, source, coalesce(CAST(action_time AS DATE), date) AS date,
         lpad(monitor_id, greatest(4, length(monitor_id))::INT, '0') AS monitor_id,
         lpad(camera_id, greatest(5, length(camera_id))::INT, '0') AS camera_id,
         translate(trim(car, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS car,
         action_time, speed,
         lpad(road_id, greatest(2, length(road_id))::INT, '0') AS road_id,
         lpad(area_id, greatest(2, length(area_id))::INT, '0') AS area_id
  FROM rows
), ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY date, monitor_id, camera_id, car, action_time, speed, road_id, area_id ORDER BY place) AS copy
  FROM repaired
)
SELECT source, date, count(*) AS received, count(*) FILTER (WHERE copy = 1) AS added
FROM ranked GROUP BY source, date
