-- Passages per checkpoint per filed day.
SELECT date, monitor_id, count(*) AS flow FROM passages GROUP BY date, monitor_id
