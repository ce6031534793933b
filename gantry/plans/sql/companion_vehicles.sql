-- Pairs of vehicles within 60 s of each other at three or more checkpoints on one day.
WITH s AS (
  SELECT DISTINCT CAST(action_time AS DATE) AS day, monitor_id, car, action_time
  FROM passages WHERE action_time IS NOT NULL
)
SELECT a.day, a.car AS car_a, b.car AS car_b, count(DISTINCT a.monitor_id) AS checkpoints,
       min(least(a.action_time, b.action_time)) AS first_met,
       max(greatest(a.action_time, b.action_time)) AS last_met
FROM s a JOIN s b ON a.day = b.day AND a.monitor_id = b.monitor_id AND a.car < b.car
  AND abs(epoch(a.action_time) - epoch(b.action_time)) <= 60
GROUP BY ALL HAVING count(DISTINCT a.monitor_id) >= 3
