-- Each event's vector scaled to unit Euclidean length; a zero vector stays zero.
WITH v AS (/*include:event_vectors*/),
n AS (SELECT *, sqrt(female_price * female_price + male_price * male_price + action_count * action_count + action_sum * action_sum) AS nrm FROM v)
SELECT event_id,
       CASE WHEN nrm > 0 THEN female_price / nrm ELSE 0 END AS female_price,
       CASE WHEN nrm > 0 THEN male_price / nrm ELSE 0 END AS male_price,
       CASE WHEN nrm > 0 THEN action_count / nrm ELSE 0 END AS action_count,
       CASE WHEN nrm > 0 THEN action_sum / nrm ELSE 0 END AS action_sum
FROM n
