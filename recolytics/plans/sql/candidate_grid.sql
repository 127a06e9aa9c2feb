-- Every distinct target member paired with every event starting on or after the test cut-off.
SELECT t.user_id, e.event_id
FROM (SELECT DISTINCT user_id FROM target_members) t
CROSS JOIN (SELECT event_id FROM event_catalog WHERE event_start_at >= TIMESTAMP '2017-09-24 00:00:00') e
