-- Training pairs: strongest action y and ln(1 + typed rows) of the member and of the event (shared by the model queries).
WITH typed AS (SELECT * FROM action_log WHERE action_type IS NOT NULL),
mu AS (SELECT user_id, ln(1 + count(*)) AS member_activity FROM typed GROUP BY user_id),
ev AS (SELECT event_id, ln(1 + count(*)) AS event_activity FROM typed WHERE event_id IS NOT NULL GROUP BY event_id),
p AS (SELECT user_id, event_id, CAST(max(action_type) AS DOUBLE) AS y FROM typed WHERE event_id IS NOT NULL GROUP BY user_id, event_id)
SELECT p.user_id, p.event_id, p.y, mu.member_activity, ev.event_activity
FROM p JOIN mu USING (user_id) JOIN ev USING (event_id)
