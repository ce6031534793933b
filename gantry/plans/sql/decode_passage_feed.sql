-- Feed records decoded by position; unparseable times and speeds are null.
WITH f AS (SELECT partition, "offset", timestamp, string_split(value, chr(1)) AS f FROM passage_feed)
SELECT partition, "offset", timestamp AS record_time, f[2] AS monitor_id, f[3] AS camera_id, f[4] AS car,
       CASE WHEN regexp_full_match(f[5], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN timezone('UTC', try_strptime(f[5], '%Y-%m-%d %H:%M:%S')) END AS action_time,
       CASE WHEN regexp_full_match(f[6], '[+-]?[0-9]+') THEN TRY_CAST(f[6] AS INTEGER) END AS speed,
       f[7] AS road_id, f[8] AS area_id
FROM f
