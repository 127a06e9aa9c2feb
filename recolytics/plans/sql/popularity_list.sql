-- Validation pairs with their label and the event's weight before the cut-off (shared by the NDCG reports).
WITH labelled AS (/*include:attach_validation_labels*/),
hist AS (
    SELECT event_id, sum(action_type) AS s FROM action_log
    WHERE time_stamp < TIMESTAMP '2017-09-18 00:00:00' GROUP BY event_id
)
SELECT l.user_id, l.event_id, l.label, CAST(coalesce(h.s, 0) AS BIGINT) AS score
FROM labelled l LEFT JOIN hist h USING (event_id)
