-- Events whose action weight from active members reaches the 90th percentile of such weights.
WITH active AS (/*include:active_members*/),
w AS (
    SELECT a.event_id, CAST(coalesce(sum(a.action_type), 0) AS BIGINT) AS weight
    FROM action_log a WHERE a.event_id IS NOT NULL AND a.user_id IN (SELECT user_id FROM active)
    GROUP BY a.event_id
),
t AS (SELECT CAST(quantile_cont(weight, 0.9) AS DOUBLE) AS threshold FROM w)
SELECT w.event_id, w.weight, t.threshold FROM w CROSS JOIN t WHERE w.weight >= t.threshold
