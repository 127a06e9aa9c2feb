-- Timed actions marked history before the validation cut-off, labels from it on.
SELECT user_id, event_id, time_stamp, action_type, num_of_people, total_price,
       CASE WHEN time_stamp < TIMESTAMP '2017-09-18 00:00:00' THEN 'history' ELSE 'labels' END AS split
FROM action_log WHERE time_stamp IS NOT NULL
