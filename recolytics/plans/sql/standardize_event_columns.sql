-- Each event vector column z-scored with the population standard deviation; constant columns become 0.
WITH v AS (/*include:event_vectors*/),
s AS (
    SELECT avg(female_price) AS m1, stddev_pop(female_price) AS s1, avg(male_price) AS m2, stddev_pop(male_price) AS s2,
           avg(action_count) AS m3, stddev_pop(action_count) AS s3, avg(action_sum) AS m4, stddev_pop(action_sum) AS s4
    FROM v
)
SELECT event_id,
       CASE WHEN s1 > 0 THEN (female_price - m1) / s1 ELSE 0 END AS female_price,
       CASE WHEN s2 > 0 THEN (male_price - m2) / s2 ELSE 0 END AS male_price,
       CASE WHEN s3 > 0 THEN (action_count - m3) / s3 ELSE 0 END AS action_count,
       CASE WHEN s4 > 0 THEN (action_sum - m4) / s4 ELSE 0 END AS action_sum
FROM v CROSS JOIN s
