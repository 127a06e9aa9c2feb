-- Each event's mean action strength and its 0..3 grade.
SELECT event_id, CAST(avg(action_type) AS DOUBLE) AS mean_action,
       CAST(CASE WHEN avg(action_type) IS NULL OR isnan(avg(action_type)) THEN NULL
                 WHEN avg(action_type) < 0.5 THEN 0 WHEN avg(action_type) < 1.5 THEN 1
                 WHEN avg(action_type) < 2.5 THEN 2 ELSE 3 END AS INTEGER) AS grade
FROM action_log WHERE event_id IS NOT NULL GROUP BY event_id
