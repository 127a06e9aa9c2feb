-- Per-event action totals over the whole log.
SELECT event_id, count(*) AS rows,
       count(*) FILTER (WHERE action_type = 1) AS count_type_1,
       count(*) FILTER (WHERE action_type = 2) AS count_type_2,
       count(*) FILTER (WHERE action_type = 3) AS count_type_3,
       CAST(coalesce(sum(action_type), 0) AS BIGINT) AS action_sum
FROM action_log WHERE event_id IS NOT NULL GROUP BY event_id
