-- Every action with its cleaned event attributes and its actor's cleaned profile.
WITH ev AS (/*include:clean_event_catalog*/),
mem AS (/*include:clean_member_profiles*/)
SELECT a.user_id, a.event_id, a.time_stamp, a.action_type,
       CAST(coalesce(a.num_of_people, 0) AS BIGINT) AS num_of_people,
       CAST(coalesce(a.total_price, 0) AS DOUBLE) AS total_price,
       ev.female_age_lower, ev.female_age_upper, ev.male_age_lower, ev.male_age_upper,
       ev.event_start_at, ev.prefecture, ev.female_price, ev.male_price, ev.interest,
       mem.age, mem.gender, mem.residence, mem.created_on
FROM action_log a
LEFT JOIN ev ON ev.event_id = a.event_id
LEFT JOIN mem ON mem.user_id = a.user_id
