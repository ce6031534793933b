-- Passages per road and area per UTC hour.
SELECT timezone('UTC', date_trunc('hour', action_time AT TIME ZONE 'UTC')) AS hour, road_id, area_id, count(*) AS flow
FROM passages WHERE action_time IS NOT NULL AND road_id IS NOT NULL AND area_id IS NOT NULL GROUP BY ALL
