-- Speed band counts per road, ranked from fastest to slowest traffic.
WITH b AS (
  SELECT road_id,
         count(*) FILTER (WHERE speed >= 120) AS high,
         count(*) FILTER (WHERE speed >= 90 AND speed < 120) AS middle,
         count(*) FILTER (WHERE (speed >= 60 AND speed < 90) OR speed <= 0) AS normal,
         count(*) FILTER (WHERE speed > 0 AND speed < 60) AS low
  FROM passages WHERE road_id IS NOT NULL GROUP BY road_id
)
SELECT *, CAST(row_number() OVER (ORDER BY high DESC, middle DESC, normal DESC, low DESC, road_id) AS INTEGER) AS rank
FROM b
