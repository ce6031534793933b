-- Passages per checkpoint per UTC hour.
SELECT timezone('UTC', date_trunc('hour', action_time AT TIME ZONE 'UTC')) AS hour, monitor_id, count(*) AS flow
FROM passages WHERE action_time IS NOT NULL GROUP BY ALL
