-- One summary row per plate.
SELECT car, count(*) AS passages, min(action_time) AS first_seen, max(action_time) AS last_seen,
       count(DISTINCT monitor_id) AS checkpoints, count(DISTINCT area_id) AS areas, max(speed) AS max_speed
FROM passages GROUP BY car
