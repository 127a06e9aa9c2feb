-- Timed actions numbered in time order; the first 80% are history, the rest labels.
WITH r AS (
    SELECT *, row_number() OVER (ORDER BY time_stamp NULLS FIRST, user_id NULLS FIRST, event_id NULLS FIRST,
                                          action_type NULLS FIRST, num_of_people NULLS FIRST, total_price NULLS FIRST) AS position,
           count(*) OVER () AS n
    FROM action_log WHERE time_stamp IS NOT NULL
)
SELECT CAST(position AS BIGINT) AS position, user_id, event_id, time_stamp, action_type, num_of_people, total_price,
       CASE WHEN position <= floor(n * 0.8) THEN 'history' ELSE 'labels' END AS split
FROM r
