-- Trips of each vehicle: a sighting more than 1,800 s after the one before starts a new trip.
WITH t AS (
  SELECT *, coalesce(epoch(action_time) - epoch(lag(action_time) OVER w) > 1800, true) AS new_trip
  FROM passages WHERE action_time IS NOT NULL
  WINDOW w AS (PARTITION BY car ORDER BY action_time)
), n AS (
  SELECT *, sum(new_trip::INT) OVER (PARTITION BY car ORDER BY action_time) AS trip FROM t
), e AS (
  SELECT *, min(action_time) OVER g AS start_time, max(action_time) OVER g AS end_time
  FROM n WINDOW g AS (PARTITION BY car, trip)
)
SELECT car, start_time, end_time,
       min(monitor_id) FILTER (WHERE action_time = start_time) AS origin,
       max(monitor_id) FILTER (WHERE action_time = end_time) AS destination,
       count(*) AS passages, count(DISTINCT monitor_id) AS checkpoints
FROM e GROUP BY car, start_time, end_time
