-- Moves between consecutive checkpoints of the same vehicle.
WITH t AS (
  SELECT monitor_id AS from_monitor,
         lead(monitor_id) OVER (PARTITION BY car ORDER BY action_time, monitor_id) AS to_monitor
  FROM passages WHERE action_time IS NOT NULL
)
SELECT from_monitor, to_monitor, count(*) AS moves FROM t WHERE to_monitor IS NOT NULL GROUP BY ALL
