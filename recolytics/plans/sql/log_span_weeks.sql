-- First and last action time and the whole weeks between them.
SELECT min(time_stamp) AS first_action, max(time_stamp) AS last_action,
       CAST(floor(date_diff('microsecond', min(time_stamp), max(time_stamp)) / 604800000000.0) AS BIGINT) AS span_weeks
FROM action_log WHERE time_stamp IS NOT NULL
