-- Every non-empty landed line with its typed fields, or the first failing check.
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
