-- Vehicles at checkpoint 0001 on 2024-03-11, earliest first.
SELECT row_number() OVER (ORDER BY action_time, car) AS position, action_time, car
FROM passages
WHERE date = DATE '2024-03-11' AND monitor_id = '0001' AND action_time IS NOT NULL
