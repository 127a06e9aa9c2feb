-- Per catalogue event: imputed prices, typed action count and action sum (shared by the scaling queries).
WITH ev AS (/*include:clean_event_catalog*/),
s AS (
    SELECT event_id, count(*) AS c, sum(action_type) AS t FROM action_log
    WHERE action_type IS NOT NULL AND event_id IS NOT NULL GROUP BY event_id
)
SELECT e.event_id, CAST(e.female_price AS DOUBLE) AS female_price, CAST(e.male_price AS DOUBLE) AS male_price,
       CAST(coalesce(s.c, 0) AS DOUBLE) AS action_count, CAST(coalesce(s.t, 0) AS DOUBLE) AS action_sum
FROM ev e LEFT JOIN s USING (event_id)
