-- Tenure, same prefecture and the pair's action statistics for each candidate pair.
WITH grid AS (/*include:candidate_grid*/),
mem AS (/*include:clean_member_profiles*/),
acts AS (
    SELECT user_id, event_id,
           count(*) FILTER (WHERE action_type = 1) AS c1,
           count(*) FILTER (WHERE action_type = 2) AS c2,
           count(*) FILTER (WHERE action_type = 3) AS c3,
           sum(action_type) AS s
    FROM action_log GROUP BY user_id, event_id
)
SELECT g.user_id, g.event_id,
       CAST(floor(date_diff('microsecond', m.created_on, e.event_start_at) / 86400000000.0) AS BIGINT) AS tenure_days,
       CAST(CASE WHEN m.residence = e.prefecture THEN 1 ELSE 0 END AS INTEGER) AS same_location,
       CAST(coalesce(c1, 0) AS BIGINT) AS count_type_1,
       CAST(coalesce(c2, 0) AS BIGINT) AS count_type_2,
       CAST(coalesce(c3, 0) AS BIGINT) AS count_type_3,
       CAST(coalesce(s, 0) AS BIGINT) AS action_sum
FROM grid g
JOIN mem m ON m.user_id = g.user_id
JOIN event_catalog e ON e.event_id = g.event_id
LEFT JOIN acts a ON a.user_id = g.user_id AND a.event_id = g.event_id
