-- The three busiest (road, area) pairs strictly between 2024-03-05 and 2024-03-10 UTC.
SELECT * FROM (
  SELECT road_id, area_id, count(*) AS flow,
         CAST(row_number() OVER (ORDER BY count(*) DESC, road_id, area_id) AS INTEGER) AS rank
  FROM passages
  WHERE action_time > TIMESTAMPTZ '2024-03-05 00:00:00+00' AND action_time < TIMESTAMPTZ '2024-03-10 00:00:00+00'
    AND road_id IS NOT NULL AND area_id IS NOT NULL
  GROUP BY road_id, area_id
) WHERE rank <= 3
