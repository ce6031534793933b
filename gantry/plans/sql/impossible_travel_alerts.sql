-- Consecutive sightings of a plate farther apart than 260 km/h covers in the time between them.
WITH s AS (
  SELECT car, action_time, monitor_id, easting, northing,
         lead(action_time) OVER w AS to_time, lead(monitor_id) OVER w AS to_monitor,
         lead(easting) OVER w AS to_easting, lead(northing) OVER w AS to_northing
  FROM passages JOIN checkpoints USING (monitor_id)
  WHERE action_time IS NOT NULL AND easting IS NOT NULL AND northing IS NOT NULL
  WINDOW w AS (PARTITION BY car ORDER BY action_time, monitor_id)
), d AS (
  SELECT *, sqrt((to_easting - easting) ** 2 + (to_northing - northing) ** 2) AS distance_m,
         epoch(to_time) - epoch(action_time) AS seconds
  FROM s WHERE to_monitor <> monitor_id
)
SELECT car, action_time AS from_time, monitor_id AS from_monitor, to_time, to_monitor, distance_m,
       CASE WHEN seconds > 0 THEN distance_m * 3.6 / seconds END AS speed_kmh
FROM d WHERE 18 * distance_m > 5 * 260 * seconds
