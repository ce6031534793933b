-- Passages and mean speed per camera, ranked by flow.
SELECT monitor_id, camera_id, count(*) AS flow, avg(speed) AS avg_speed,
       row_number() OVER (ORDER BY count(*) DESC, monitor_id, camera_id) AS rank
FROM passages GROUP BY monitor_id, camera_id
