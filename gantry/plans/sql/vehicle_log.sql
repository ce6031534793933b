-- Every timed passage of the most seen plate, in order.
WITH p AS (SELECT car FROM passages GROUP BY car ORDER BY count(*) DESC, car LIMIT 1)
SELECT row_number() OVER (ORDER BY action_time, monitor_id, camera_id, speed NULLS FIRST, road_id NULLS FIRST, area_id NULLS FIRST) AS position,
       action_time, monitor_id, camera_id, speed, road_id, area_id
FROM passages WHERE car = (SELECT car FROM p) AND action_time IS NOT NULL
