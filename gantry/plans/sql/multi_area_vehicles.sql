-- Plates in two or more areas between 2024-03-11 08:00:00 and 08:10:00 UTC, both included.
SELECT car, list_sort(list(DISTINCT area_id)) AS areas, CAST(count(DISTINCT area_id) AS INTEGER) AS area_count
FROM passages
WHERE action_time BETWEEN TIMESTAMPTZ '2024-03-11 08:00:00+00' AND TIMESTAMPTZ '2024-03-11 08:10:00+00'
  AND area_id IS NOT NULL
GROUP BY car HAVING count(DISTINCT area_id) >= 2
