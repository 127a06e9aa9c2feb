-- Each member's 20 events with the most action weight in their own history.
WITH w AS (
    SELECT user_id, event_id, CAST(coalesce(sum(action_type), 0) AS BIGINT) AS weight
    FROM action_log WHERE event_id IS NOT NULL GROUP BY user_id, event_id
),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY weight DESC, event_id) AS rk FROM w)
SELECT user_id, event_id, weight, CAST(rk AS INTEGER) AS rank FROM r WHERE rk <= 20
