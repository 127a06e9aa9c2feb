-- Actions, applications and distinct members by home region and event region.
WITH regions AS (/*include:member_regions*/)
SELECT r.region AS member_region,
       coalesce(pr.region, '九州') AS event_region,
       count(*) AS actions,
       count(*) FILTER (WHERE a.action_type = 3) AS applications,
       count(DISTINCT a.user_id) AS distinct_members
FROM action_log a
JOIN event_catalog e ON e.event_id = a.event_id
LEFT JOIN prefecture_regions pr ON pr.prefecture = e.prefecture
LEFT JOIN regions r ON r.user_id = a.user_id
GROUP BY 1, 2
