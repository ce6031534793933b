-- The five busiest checkpoints.
SELECT * FROM (
  SELECT monitor_id, count(*) AS flow,
         CAST(row_number() OVER (ORDER BY count(*) DESC, monitor_id) AS INTEGER) AS rank
  FROM passages
  GROUP BY monitor_id
) WHERE rank <= 5
