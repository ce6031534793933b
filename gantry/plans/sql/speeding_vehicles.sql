-- High-speed (>= 120) passages per plate and UTC day.
SELECT car, CAST(action_time AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS high_speed_passages, max(speed) AS max_speed
FROM passages WHERE action_time IS NOT NULL AND speed >= 120
GROUP BY ALL
