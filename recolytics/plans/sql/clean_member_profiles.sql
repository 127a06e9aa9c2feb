-- One imputed profile per user known from member_profiles, action_log or target_members.
WITH users AS (
    SELECT user_id FROM member_profiles
    UNION SELECT user_id FROM action_log
    UNION SELECT user_id FROM target_members
),
prof AS (
    SELECT user_id, age, CASE WHEN gender = '女性' THEN 0 ELSE 1 END AS gender,
           prefecture AS residence, created_on
    FROM member_profiles
),
stats AS (
    SELECT median(age) AS m_age,
           CASE WHEN count(*) FILTER (WHERE gender = 0) >= count(*) FILTER (WHERE gender = 1) THEN 0 ELSE 1 END AS m_gender,
           max(created_on) AS m_created
    FROM prof
)
SELECT u.user_id,
       CAST(coalesce(p.age, s.m_age) AS DOUBLE) AS age,
       CAST(coalesce(p.gender, s.m_gender) AS INTEGER) AS gender,
       coalesce(p.residence, '東京都') AS residence,
       coalesce(p.created_on, s.m_created) AS created_on
FROM users u LEFT JOIN prof p USING (user_id) CROSS JOIN stats s
WHERE u.user_id IS NOT NULL
