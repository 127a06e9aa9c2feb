-- Imputed age, encoded gender, action counts by type and action weight per member.
WITH mem AS (/*include:clean_member_profiles*/),
acts AS (
    SELECT user_id,
           count(*) FILTER (WHERE action_type = 1) AS c1,
           count(*) FILTER (WHERE action_type = 2) AS c2,
           count(*) FILTER (WHERE action_type = 3) AS c3,
           sum(action_type) AS s
    FROM action_log GROUP BY user_id
)
SELECT m.user_id, m.age, m.gender,
       CAST(coalesce(c1, 0) AS BIGINT) AS count_type_1,
       CAST(coalesce(c2, 0) AS BIGINT) AS count_type_2,
       CAST(coalesce(c3, 0) AS BIGINT) AS count_type_3,
       CAST(coalesce(s, 0) AS BIGINT) AS action_sum
FROM mem m LEFT JOIN acts a USING (user_id)
