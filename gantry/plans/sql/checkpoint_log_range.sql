-- Vehicles at checkpoint 0001 on each day 2024-03-11..13, earliest first per day.
SELECT date, row_number() OVER (PARTITION BY date ORDER BY action_time, car) AS position, action_time, car
FROM passages
WHERE date BETWEEN DATE '2024-03-11' AND DATE '2024-03-13' AND monitor_id = '0001' AND action_time IS NOT NULL
