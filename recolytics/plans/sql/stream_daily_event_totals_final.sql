-- Equals the stream's result where no row is read after its day has closed.
SELECT time_stamp::DATE AS day, event_id, count(*) AS rows,
  count(*) FILTER (action_type = 1) AS count_type_1,
  count(*) FILTER (action_type = 2) AS count_type_2,
  count(*) FILTER (action_type = 3) AS count_type_3,
  coalesce(sum(action_type), 0)::BIGINT AS action_sum
FROM action_log
WHERE event_id IS NOT NULL AND time_stamp::DATE + INTERVAL 8 DAY <= (SELECT max(time_stamp) FROM action_log)
GROUP BY 1, 2
