-- Smallest and largest value of each profiled column.
WITH mem AS (/*include:clean_member_profiles*/)
SELECT 'member_age' AS column_name, CAST(min(age) AS DOUBLE) AS min_value, CAST(max(age) AS DOUBLE) AS max_value FROM member_profiles
UNION ALL SELECT 'action_age', min(m.age), max(m.age) FROM action_log a LEFT JOIN mem m USING (user_id)
UNION ALL SELECT 'action_user_id', CAST(min(user_id) AS DOUBLE), CAST(max(user_id) AS DOUBLE) FROM action_log
UNION ALL SELECT 'action_event_id', CAST(min(event_id) AS DOUBLE), CAST(max(event_id) AS DOUBLE) FROM action_log
