-- Imputed prices, action counts by type and action weight per catalogue event.
WITH ev AS (/*include:clean_event_catalog*/),
acts AS (
    SELECT event_id,
           count(*) FILTER (WHERE action_type = 1) AS c1,
           count(*) FILTER (WHERE action_type = 2) AS c2,
           count(*) FILTER (WHERE action_type = 3) AS c3,
           sum(action_type) AS s
    FROM action_log WHERE event_id IS NOT NULL GROUP BY event_id
)
SELECT e.event_id, e.female_price, e.male_price,
       CAST(coalesce(c1, 0) AS BIGINT) AS count_type_1,
       CAST(coalesce(c2, 0) AS BIGINT) AS count_type_2,
       CAST(coalesce(c3, 0) AS BIGINT) AS count_type_3,
       CAST(coalesce(s, 0) AS BIGINT) AS action_sum
FROM ev e LEFT JOIN acts a USING (event_id)
