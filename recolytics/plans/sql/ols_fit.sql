-- Least squares with intercept on the activity features: one row per term.
WITH rows_uv AS (SELECT member_activity AS u, event_activity AS v, y FROM (/*include:activity_rows*/)),
alpha_value AS (SELECT 0.0 AS alpha),
f AS (/*include:centered_activity_fit*/)
SELECT 'intercept' AS term, CAST(intercept AS DOUBLE) AS weight FROM f
UNION ALL SELECT 'member_activity', w1 FROM f
UNION ALL SELECT 'event_activity', w2 FROM f
