-- Moves between consecutive checkpoints of the same vehicle with their mean and longest duration.
WITH t AS (
  SELECT monitor_id AS from_monitor, action_time AS from_time,
         lead(monitor_id) OVER w AS to_monitor, lead(action_time) OVER w AS to_time
  FROM passages WHERE action_time IS NOT NULL
  WINDOW w AS (PARTITION BY car ORDER BY action_time, monitor_id)
)
SELECT from_monitor, to_monitor, count(*) AS moves,
       avg(epoch(to_time) - epoch(from_time)) AS avg_seconds,
       CAST(max(epoch(to_time) - epoch(from_time)) AS BIGINT) AS max_seconds
FROM t WHERE to_monitor IS NOT NULL GROUP BY ALL
