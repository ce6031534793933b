-- Daily quality counts of the passage table.
WITH g AS (
  SELECT date, monitor_id, camera_id, car, action_time, speed, road_id, area_id, count(*) AS c
  FROM passages GROUP BY ALL
)
SELECT date,
       CAST(sum(c) AS BIGINT) AS rows,
       CAST(sum(c - 1) AS BIGINT) AS repeated_rows,
       CAST(coalesce(sum(c) FILTER (WHERE car = '未识别'), 0) AS BIGINT) AS unreadable_plates,
       CAST(coalesce(sum(c) FILTER (WHERE action_time IS NULL), 0) AS BIGINT) AS null_time,
       CAST(coalesce(sum(c) FILTER (WHERE speed IS NULL), 0) AS BIGINT) AS null_speed,
       CAST(coalesce(sum(c) FILTER (WHERE length(monitor_id) < 4 OR length(camera_id) < 5
            OR (road_id IS NOT NULL AND length(road_id) < 2) OR (area_id IS NOT NULL AND length(area_id) < 2)), 0) AS BIGINT) AS unpadded_ids,
       CAST(coalesce(sum(c) FILTER (WHERE action_time IS NOT NULL
            AND CAST(action_time AT TIME ZONE 'UTC' AS DATE) <> date), 0) AS BIGINT) AS late_rows
FROM g GROUP BY date
