-- Each member and event pair's strongest action type and number of rows.
SELECT user_id, event_id, max(action_type) AS strongest, count(*) AS actions
FROM action_log WHERE event_id IS NOT NULL
GROUP BY user_id, event_id
