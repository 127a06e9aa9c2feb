-- Exact, linearly interpolated 90th percentile of per-event action weight.
WITH w AS (
    SELECT event_id, CAST(coalesce(sum(action_type), 0) AS BIGINT) AS weight
    FROM action_log WHERE event_id IS NOT NULL GROUP BY event_id
)
SELECT count(*) AS events, CAST(quantile_cont(weight, 0.9) AS DOUBLE) AS p90 FROM w
