-- Consecutive sightings of a plate in different areas at most 600 s apart.
WITH t AS (
  SELECT car, action_time, area_id,
         lead(action_time) OVER w AS next_time, lead(area_id) OVER w AS next_area
  FROM passages WHERE action_time IS NOT NULL AND area_id IS NOT NULL
  WINDOW w AS (PARTITION BY car ORDER BY action_time, area_id)
)
SELECT car, action_time AS from_time, area_id AS from_area, next_time AS to_time, next_area AS to_area
FROM t
WHERE next_area IS NOT NULL AND next_area <> area_id AND epoch(next_time) - epoch(action_time) <= 600
