-- Mean flow of each checkpoint in each hour of day over all days with traffic before 2024-03-17.
WITH e AS (SELECT * FROM passages WHERE action_time < TIMESTAMPTZ '2024-03-17 00:00:00+00'),
h AS (SELECT monitor_id, hour(action_time) AS h, count(*) AS n FROM e GROUP BY ALL),
g AS (SELECT monitor_id, h FROM (SELECT DISTINCT monitor_id FROM e), range(24) r(h))
SELECT monitor_id, TIMESTAMPTZ '2024-03-17 00:00:00+00' + to_hours(h) AS hour,
       coalesce(n, 0) / (SELECT count(DISTINCT CAST(action_time AS DATE)) FROM e) AS flow
FROM g LEFT JOIN h USING (monitor_id, h)
