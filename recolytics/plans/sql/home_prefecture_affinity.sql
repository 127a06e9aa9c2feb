-- Each member's commonest event prefecture and whether it is where they live.
WITH mem AS (/*include:clean_member_profiles*/),
counts AS (
    SELECT a.user_id, e.prefecture, count(*) AS n
    FROM action_log a JOIN event_catalog e ON e.event_id = a.event_id
    WHERE e.prefecture IS NOT NULL
    GROUP BY a.user_id, e.prefecture
),
best AS (
    SELECT user_id, prefecture AS home_prefecture
    FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, prefecture ASC) AS r FROM counts)
    WHERE r = 1
)
SELECT m.user_id, b.home_prefecture,
       CAST(CASE WHEN b.home_prefecture = m.residence THEN 1 ELSE 0 END AS INTEGER) AS affinity
FROM mem m LEFT JOIN best b USING (user_id)
