-- Every checkpoint's passage count, rank 1 = busiest, ties by monitor_id.
SELECT monitor_id, count(*) AS flow,
       CAST(row_number() OVER (ORDER BY count(*) DESC, monitor_id) AS INTEGER) AS rank
FROM passages
GROUP BY monitor_id
