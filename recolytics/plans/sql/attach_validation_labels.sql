-- Target × validation-window events labelled with the strongest action from the cut-off on.
WITH grid AS (
    SELECT t.user_id, e.event_id
    FROM (SELECT DISTINCT user_id FROM target_members) t
    CROSS JOIN (/*include:validation_window_events*/) e
),
obs AS (
    SELECT user_id, event_id, max(action_type) AS best FROM action_log
    WHERE time_stamp >= TIMESTAMP '2017-09-18 00:00:00'
    GROUP BY user_id, event_id
)
SELECT g.user_id, g.event_id, CAST(coalesce(o.best, 0) AS INTEGER) AS label
FROM grid g LEFT JOIN obs o ON o.user_id = g.user_id AND o.event_id = g.event_id
