-- Event one-hot encodings over catalogue-wide vocabularies, in long form.
WITH ev AS (/*include:clean_event_catalog*/),
cats AS (
    SELECT event_id, 'fl' AS family, regexp_replace(CAST(female_age_lower AS VARCHAR), '\.0$', '') AS value FROM ev
    UNION ALL SELECT event_id, 'fu', regexp_replace(CAST(female_age_upper AS VARCHAR), '\.0$', '') FROM ev
    UNION ALL SELECT event_id, 'ml', regexp_replace(CAST(male_age_lower AS VARCHAR), '\.0$', '') FROM ev
    UNION ALL SELECT event_id, 'mu', regexp_replace(CAST(male_age_upper AS VARCHAR), '\.0$', '') FROM ev
    UNION ALL SELECT event_id, 'on', dayname(event_start_at) FROM ev
    UNION ALL SELECT event_id, 'interest', interest FROM ev
    UNION ALL SELECT event_id, 'at', prefecture FROM ev
),
vocab AS (SELECT DISTINCT family, value AS category FROM cats WHERE value IS NOT NULL)
SELECT c.event_id, c.family, v.category,
       CAST(CASE WHEN c.value = v.category THEN 1 ELSE 0 END AS INTEGER) AS flag
FROM cats c JOIN vocab v USING (family)
