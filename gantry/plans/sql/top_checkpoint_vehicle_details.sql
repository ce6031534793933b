-- Every passage at the five busiest checkpoints, repeats kept.
WITH top AS (
  SELECT monitor_id FROM passages GROUP BY monitor_id ORDER BY count(*) DESC, monitor_id LIMIT 5
)
SELECT date, monitor_id, camera_id, car, action_time, speed, road_id, area_id
FROM passages WHERE monitor_id IN (SELECT monitor_id FROM top)
