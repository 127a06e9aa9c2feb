-- Members with at least as many typed actions as the log spans whole weeks.
WITH span AS (/*include:log_span_weeks*/)
SELECT a.user_id, count(a.action_type) AS action_count, span.span_weeks
FROM action_log a CROSS JOIN span
GROUP BY a.user_id, span.span_weeks
HAVING count(a.action_type) >= span.span_weeks
