-- Busiest UTC hour per checkpoint and day; the earliest hour wins a tie.
WITH h AS (
  SELECT monitor_id, CAST(action_time AT TIME ZONE 'UTC' AS DATE) AS day,
         CAST(hour(action_time AT TIME ZONE 'UTC') AS INTEGER) AS hour, count(*) AS flow
  FROM passages WHERE action_time IS NOT NULL GROUP BY ALL
)
SELECT monitor_id, day, hour, flow FROM h
QUALIFY row_number() OVER (PARTITION BY monitor_id, day ORDER BY flow DESC, hour) = 1
