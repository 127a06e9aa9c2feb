-- Ridge (alpha 1, with intercept) on unit-length activity vectors: one row per term.
WITH raw AS (/*include:activity_rows*/),
rows_uv AS (
    SELECT CASE WHEN nrm > 0 THEN member_activity / nrm ELSE 0 END AS u,
           CASE WHEN nrm > 0 THEN event_activity / nrm ELSE 0 END AS v, y
    FROM (SELECT *, sqrt(member_activity * member_activity + event_activity * event_activity) AS nrm FROM raw)
),
alpha_value AS (SELECT 1.0 AS alpha),
f AS (/*include:centered_activity_fit*/)
SELECT 'intercept' AS term, CAST(intercept AS DOUBLE) AS weight FROM f
UNION ALL SELECT 'member_activity', w1 FROM f
UNION ALL SELECT 'event_activity', w2 FROM f
