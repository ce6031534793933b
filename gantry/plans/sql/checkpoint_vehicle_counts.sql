-- Passages and distinct plates per checkpoint.
SELECT monitor_id, count(*) AS passages, count(DISTINCT car) AS vehicles FROM passages GROUP BY monitor_id
