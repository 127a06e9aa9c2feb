-- Strongest observed action of active members on popular events.
WITH active AS (/*include:active_members*/),
popular AS (/*include:popular_training_events*/)
SELECT user_id, event_id, max(action_type) AS rating
FROM action_log
WHERE action_type IS NOT NULL
  AND user_id IN (SELECT user_id FROM active)
  AND event_id IN (SELECT event_id FROM popular)
GROUP BY user_id, event_id
