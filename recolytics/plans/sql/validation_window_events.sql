-- Catalogue events starting in [2017-09-18, 2017-09-24).
SELECT event_id, event_start_at FROM event_catalog
WHERE event_start_at >= TIMESTAMP '2017-09-18 00:00:00' AND event_start_at < TIMESTAMP '2017-09-24 00:00:00'
