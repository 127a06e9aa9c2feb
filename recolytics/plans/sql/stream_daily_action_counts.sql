-- Actions per calendar day of occurrence and action type.
SELECT CAST(time_stamp AS DATE) AS day, action_type, count(*) AS actions
FROM action_log WHERE time_stamp IS NOT NULL AND action_type IS NOT NULL GROUP BY 1, 2
